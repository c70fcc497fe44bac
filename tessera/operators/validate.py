"""Set-based validation of semi-structured records.

A record is a ``VARIANT`` value. Validation runs as three projections: every checked member is
extracted once with its JSON type, each field's error kind (``missing``, ``null``, ``type`` or
``rule``; NULL when it passes) and typed value are derived from those columns, and the errors
of a record are gathered in field order into an ``array<struct<field, kind>>``. Nothing runs
per row in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import DECIMAL_TEXT, INTEGER_TEXT

TRUE_WORDS = ("true", "yes", "on", "1", "t", "y")
FALSE_WORDS = ("false", "no", "off", "0", "f", "n")


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, object, array or null; SQL NULL when
    the value is absent."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .otherwise("number"))


def field_of(v: Column, name: str) -> Column:
    """The member ``name`` of an object variant (SQL NULL when absent or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


@dataclass(frozen=True)
class Check:
    """Error kind (NULL = passes) and typed value for one field."""
    kind: Column
    value: Column


def _presence(t: Column, required: bool = True) -> Column:
    if required:
        return F.when(t.isNull(), "missing").when(t == "null", "null")
    return F.when(t == "null", "null")


def _finish(t: Column, type_ok: Column, value: Column, rule: Column | None) -> Check:
    pres = _presence(t)
    kind = F.when(pres.isNotNull(), pres).when(~F.coalesce(type_ok, F.lit(False)), "type")
    if rule is not None:
        kind = kind.when(~F.coalesce(rule, F.lit(False)), "rule")
    return Check(kind, F.when(kind.isNull(), value))


Rule = Callable[[Column], Column]


def as_text(v: Column, t: Column, rule: Rule | None = None) -> Check:
    s = F.try_variant_get(v, "$", "string")
    return _finish(t, t == "string", s, rule(s) if rule else None)


def as_integer(v: Column, t: Column, rule: Rule | None = None) -> Check:
    """Integral JSON numbers (3 and 3.0) or integer text; 3.5, booleans and other text fail."""
    d = F.try_variant_get(v, "$", "decimal(38,10)")
    s = F.try_variant_get(v, "$", "string")
    value = (F.when((t == "number") & (d == F.floor(d)), d.try_cast("long"))
             .when((t == "string") & s.rlike(INTEGER_TEXT), F.trim(s).try_cast("long")))
    return _finish(t, value.isNotNull(), value, rule(value) if rule else None)


def as_number(v: Column, t: Column, rule: Rule | None = None) -> Check:
    """JSON numbers or decimal text, as double."""
    s = F.try_variant_get(v, "$", "string")
    value = (F.when(t == "number", F.try_variant_get(v, "$", "double"))
             .when((t == "string") & s.rlike(DECIMAL_TEXT), F.trim(s).try_cast("double")))
    ok = value.isNotNull() & ~F.isnan(F.coalesce(value, F.lit(0.0)))
    return _finish(t, ok, value, rule(value) if rule else None)


def as_boolean(v: Column, t: Column) -> Check:
    """JSON booleans or the usual yes/no words (any case)."""
    s = F.lower(F.try_variant_get(v, "$", "string"))
    value = (F.when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
             .when((t == "string") & s.isin(*TRUE_WORDS), F.lit(True))
             .when((t == "string") & s.isin(*FALSE_WORDS), F.lit(False)))
    return _finish(t, value.isNotNull(), value, None)


def as_iso_date(v: Column, t: Column) -> Check:
    """Text 'yyyy-MM-dd' naming a real calendar date."""
    s = F.try_variant_get(v, "$", "string")
    d = F.when((t == "string") & s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    return _finish(t, d.isNotNull(), d, None)


def as_text_list(v: Column, t: Column) -> Check:
    """Optional list of text: absent means empty; JSON null fails as ``null``."""
    items = F.try_variant_get(v, "$", "array<variant>")
    all_text = ~F.exists(items, lambda x: F.coalesce(F.schema_of_variant(x) != "STRING", F.lit(True)))
    ok = (t == "array") & F.coalesce(all_text, F.lit(False))
    kind = (F.when(t.isNull(), F.lit(None).cast("string")).when(t == "null", "null")
            .when(~ok, "type"))
    value = F.when(t.isNull(), F.array().cast("array<string>")).when(
        ok, F.try_variant_get(v, "$", "array<string>"))
    return Check(kind, F.when(kind.isNull(), value))


FieldCheck = Callable[[Column, Column], Check]


@dataclass
class ObjectSpec:
    """A required JSON object whose members are checked by ``members``; when the object itself
    is missing, null or not an object, only the object's error is reported."""
    members: dict[str, FieldCheck] = field(default_factory=dict)


FieldSpec = FieldCheck | ObjectSpec


def validate_records(df: DataFrame, rec_col: str, spec: dict[str, FieldSpec],
                     keep: Sequence[str]) -> DataFrame:
    """Annotate records with ``errors`` (``array<struct<field, kind>>``), ``error_count``,
    ``valid`` and a ``typed`` struct of field values (NULL where a field failed). Every row is
    kept."""
    rec = F.col(rec_col)
    # 1. extract each checked member once
    members: dict[str, Column] = {}
    for name, fs in spec.items():
        members[f"_v_{name}"] = field_of(rec, name)
    x = df.select(*keep, rec_col, *[c.alias(n) for n, c in members.items()])
    nested: dict[str, Column] = {}
    for name, fs in spec.items():
        if isinstance(fs, ObjectSpec):
            for m in fs.members:
                nested[f"_v_{name}__{m}"] = field_of(F.col(f"_v_{name}"), m)
    x = x.withColumns(nested)
    vcols = list(members) + list(nested)
    x = x.withColumns({"_t" + n[2:]: json_type(F.col(n)) for n in vcols})

    # 2. error kind and typed value per field
    values: dict[str, Column] = {}
    kinds: dict[str, Column] = {}
    for name, fs in spec.items():
        v, t = F.col(f"_v_{name}"), F.col(f"_t_{name}")
        if isinstance(fs, ObjectSpec):
            pres = _presence(t)
            obj_kind = F.when(pres.isNotNull(), pres).when(t != "object", "type")
            kinds[name] = obj_kind
            member_values = []
            for m, check in fs.members.items():
                chk = check(F.col(f"_v_{name}__{m}"), F.col(f"_t_{name}__{m}"))
                kinds[f"{name}.{m}"] = F.when(obj_kind.isNull(), chk.kind)
                member_values.append(chk.value.alias(m))
            values[name] = F.when(obj_kind.isNull(), F.struct(*member_values))
        else:
            chk = fs(v, t)
            kinds[name] = chk.kind
            values[name] = chk.value
    kind_names = {f: f"_k{i}" for i, f in enumerate(kinds)}
    y = x.select(*keep, rec_col, *[k.alias(kind_names[f]) for f, k in kinds.items()],
                 F.struct(*[c.alias(n) for n, c in values.items()]).alias("typed"))

    # 3. gather errors in field order
    errors = [F.when(F.col(kind_names[f]).isNotNull(),
                     F.struct(F.lit(f).alias("field"), F.col(kind_names[f]).alias("kind")))
              for f in kinds]
    out = y.select(*keep, rec_col, F.array_compact(F.array(*errors)).alias("errors"), "typed")
    return out.withColumns({"error_count": F.size("errors").cast("int"),
                            "valid": F.size("errors") == 0})


def split_valid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows of an annotated frame; together they hold every row."""
    return annotated.where(F.col("valid")), annotated.where(~F.col("valid"))
