"""JSON-lines parsing as built-in column expressions.

A line is parsed into a Spark VARIANT once; fields are then read with
``variant_get``.  Everything here stays inside the JVM, so no Python UDF is
involved and the expressions compose with the rest of a plan.

Spark's JSON parsers stop after the first complete value and silently ignore
trailing text (``{"a": 1} xyz`` parses).  To accept exactly one JSON object per
line, the line is wrapped as ``[line]``: that array must hold one element.  A
``]`` inside the line could close the wrapper early, so lines containing ``]``
are also wrapped as ``[line,1]``, which must then hold exactly two elements.
Together the two parses accept a line if and only if it is one JSON value
surrounded by white space; the value must also start with ``{``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string "is a decimal number" when its trimmed text matches this pattern.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Unicode-aware "only white space" test for a raw line.
WHITE_SPACE = " \t\n\x0b\f\r"
BLANK_LINE = r"(?U)^\s*$"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(name: str) -> str | None:
    """A variant path to a top-level field, or None when no quoting can express it."""
    if "'" not in name:
        return f"$['{name}']"
    if '"' not in name:
        return f'$["{name}"]'
    return None


def is_blank(line: Column | str) -> Column:
    """True for an empty or white-space-only line."""
    return _col(line).rlike(BLANK_LINE)


def wrapped_json(line: Column | str) -> Column:
    """The line parsed as the JSON array ``[line]`` (NULL when that is not valid JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), _col(line), F.lit("]")))


def object_from_wrapped(wrapped: Column | str, line: Column | str) -> Column:
    """VARIANT of the line's object given its parsed ``[line]`` wrapper, else NULL.

    The second parse, as ``[line,1]``, only runs for lines containing ``]``.
    """
    wrapped, line = _col(wrapped), _col(line)
    element = F.variant_get(wrapped, "$[0]", "variant")
    single = element.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    twice = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",1]")))
    closed_by_wrapper = F.when(F.instr(line, "]") == 0, F.lit(True)).otherwise(
        F.variant_get(twice, "$[1]", "variant").isNotNull()
        & F.variant_get(twice, "$[2]", "variant").isNull()
    )
    starts_object = line.rlike(r"^\s*\{")
    return F.when(single & starts_object & closed_by_wrapper, element)


def json_object(line: Column | str) -> Column:
    """VARIANT of the line when it is exactly one JSON object, else NULL.

    A single expression, convenient in filters.  Plans that read many fields
    should materialise :func:`wrapped_json` in its own projection first (see
    :func:`with_parsed_objects`): an expression repeated inside ``CASE``
    branches is not shared, so the line would be parsed once per use.
    """
    return object_from_wrapped(wrapped_json(line), line)


def with_parsed_objects(lines, line_col: str = "line"):
    """Add ``blank`` and ``obj`` to a lines DataFrame, parsing each line once.

    The parsed wrapper is its own projection column and is referenced
    several times by the next one, so the optimizer keeps it materialised
    instead of inlining (and re-running) the parse into every use.
    """
    out = lines.withColumn("blank", is_blank(line_col))
    out = out.withColumn("_wrapped", F.when(~F.col("blank"), wrapped_json(line_col)))
    out = out.withColumn("obj", object_from_wrapped("_wrapped", line_col)).drop("_wrapped")
    return out


def json_field(obj: Column | str, name: str) -> Column:
    """The field's value as a VARIANT; NULL when absent, variant-null when JSON null."""
    path = _path(name)
    if path is None:
        return F.variant_get(_col(obj), "$", "map<string,variant>")[name]
    return F.variant_get(_col(obj), path, "variant")


def json_string(obj: Column | str, name: str) -> Column:
    """The field as a string: a JSON string unchanged, other values as JSON text."""
    path = _path(name)
    if path is None:
        return F.variant_get(json_field(obj, name), "$", "string")
    return F.variant_get(_col(obj), path, "string")


def json_type(value: Column | str, text: Column | str) -> Column:
    """JSON type name of a VARIANT value that the line spells as ``text``.

    One of 'string', 'integer' (a number without fraction or exponent),
    'float' (any other number), 'boolean', 'object', 'array' or 'null';
    NULL when the value itself is NULL (an absent field).
    """
    value = _col(value)
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(_is_number(value), F.when(_col(text).rlike("[.eE]"), "float").otherwise("integer"))
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "VOID", "null")
        .otherwise(F.lower(t))
    )


def _is_number(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _decimal_text(obj: Column, name: str) -> Column:
    """Trimmed text of a JSON string field that spells a decimal number, else NULL."""
    value = json_field(obj, name)
    text = F.btrim(json_string(obj, name), F.lit(WHITE_SPACE))
    return F.when((F.schema_of_variant(value) == "STRING") & text.rlike(DECIMAL_TEXT), text)


def lenient_double(obj: Column | str, name: str) -> Column:
    """A JSON number, or a string holding a decimal number, as DOUBLE; else NULL."""
    obj = _col(obj)
    value = json_field(obj, name)
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double")).otherwise(
        (_decimal_text(obj, name)).try_cast("double")
    )


def _lenient_integral(obj: Column, name: str, type_name: str) -> Column:
    value = json_field(obj, name)
    as_decimal = F.when(
        _is_number(value), F.try_variant_get(value, "$", "decimal(38,18)")
    ).otherwise((_decimal_text(obj, name)).try_cast("decimal(38,18)"))
    # Integers round halves to even.
    return (F.bround(as_decimal, 0)).try_cast(type_name)


def lenient_long(obj: Column | str, name: str) -> Column:
    """A JSON number or decimal string rounded half-to-even into BIGINT; else NULL."""
    return _lenient_integral(_col(obj), name, "bigint")


def lenient_int(obj: Column | str, name: str) -> Column:
    """A JSON number or decimal string rounded half-to-even into INT; else NULL."""
    return _lenient_integral(_col(obj), name, "int")


def converts(obj: Column | str, name: str) -> Column:
    """True when a present, non-null field converts under the lenient numeric rule."""
    obj = _col(obj)
    value = json_field(obj, name)
    return _is_number(value) | _decimal_text(obj, name).isNotNull()


def lenient_casts(df, casts: dict[str, str]):
    """Apply a column-to-type map leniently to a DataFrame.

    Values that do not convert become NULL, columns the map names but the
    frame lacks are ignored, other columns pass through.  Strings convert
    when their trimmed text is a decimal number; integral targets round
    halves to even.
    """
    from pyspark.sql import types as T

    fields = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for name, type_name in casts.items():
        if name not in fields:
            continue
        col = F.col(name)
        if isinstance(fields[name], T.StringType):
            text = F.btrim(col, F.lit(WHITE_SPACE))
            numeric = F.when(text.rlike(DECIMAL_TEXT), text).try_cast("decimal(38,18)")
            if type_name in ("double", "float"):
                numeric = F.when(text.rlike(DECIMAL_TEXT), text).try_cast(type_name)
        elif isinstance(fields[name], T.NumericType):
            numeric = col.try_cast("decimal(38,18)") if type_name not in ("double", "float") else col.try_cast(type_name)
        else:
            numeric = F.lit(None)
        if type_name in ("double", "float"):
            converted = numeric.try_cast(type_name)
        else:
            converted = F.bround(numeric, 0).try_cast(type_name)
        out = out.withColumn(name, converted)
    return out
