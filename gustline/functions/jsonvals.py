"""Typed access to JSON message values.

A message value is parsed straight into a struct holding one VARIANT per key
the message needs.  A VARIANT keeps the JSON type of its value (string,
integer, decimal, double, null, object...) and the parser accepts the
non-standard ``NaN`` literal that producers write for missing numbers.  Every
check runs inside the JVM; no Python touches the rows.

The helpers return SQL expression text, so that a decoder adds dozens of
typed columns with one ``selectExpr`` call per stage instead of one driver
round trip per column function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A numeric string must hold a plain decimal number: optional sign, digits,
#: optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$(?!\\n)"

_INTEGER_KINDS = "'BIGINT','INT','SMALLINT','TINYINT'"


def utf8_text(binary: Column) -> Column:
    """Binary as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def parse(text: Column) -> Column:
    """JSON text as a VARIANT; null for null text or text that is not JSON."""
    return F.from_json(text, "variant")


def kind(parsed: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID for a
    JSON null, OBJECT<...>, ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(parsed)


def is_object(parsed: Column) -> Column:
    return kind(parsed).startswith("OBJECT")


def field(parsed: Column, name: str) -> Column:
    """The value of key ``name`` of a JSON object, as a variant: SQL null when
    absent, a variant null when present with a JSON null.  Exact key match."""
    return F.try_variant_get(parsed, f"$.{name}", "variant")


#: SQL of the pattern of a JSON string.
_STRING = r"""r'"(?:[^"\\]|\\.)*"'"""

#: Key and value of an element that is appended to a text before it is parsed.
_END = "_end"


def _end_sql(text: str) -> str:
    """A mark that the text itself can't hold."""
    return f"hex(xxhash64({text}))"


def _signed_words_sql(text: str) -> str:
    """Whether a text has ``+INF``, ``-INF`` or ``+Infinity`` outside its strings:
    Spark's parser takes them for numbers, other programs don't."""
    outside = f"regexp_replace({text}, {_STRING}, '')"
    return f"CASE WHEN contains({text}, 'INF') OR contains({text}, '+Inf') THEN {outside} RLIKE '[+-]INF|[+]Infinity' ELSE false END"


def objects_sql(text: str, names) -> str:
    """SQL parsing JSON text into an array of structs with one VARIANT per key
    in ``names``, to be passed to ``only_object_sql``.

    The text is parsed as the first element of an array. Keys match exactly (case
    included); a repeated key keeps its last value; an absent key gives SQL
    null and a JSON null a variant null.
    """
    fields = ", ".join([*(f"`{n}`: variant" for n in names), f"`{_END}`: string"])
    return (
        f"from_json(concat('[', {text}, ',{{\"{_END}\":\"', {_end_sql(text)}, '\"}}]'), "
        f"'array<struct<{fields}>>', map('allowSingleQuotes', 'false'))"
    )


def only_object_sql(objects: str, text: str) -> str:
    """The JSON object that ``text`` is, from its ``objects_sql``; null if the
    text is anything else. Text that closes the array early, or adds elements,
    moves or loses the appended one."""
    whole = f"size({objects}) = 2 AND {objects}[1].`{_END}` = {_end_sql(text)} AND NOT {_signed_words_sql(text)}"
    return f"CASE WHEN {whole} THEN {objects}[0] END"


def is_json_sql(text: str) -> str:
    """Whether a text is one JSON value of any kind and nothing else."""
    values = f"from_json(concat('[', {text}, ',\"', {_end_sql(text)}, '\"]'), 'array<variant>', map('allowSingleQuotes', 'false'))"
    mark = f"try_variant_get({values}[1], '$', 'string')"
    return f"coalesce(size({values}) = 2 AND {mark} = {_end_sql(text)} AND NOT {_signed_words_sql(text)}, false)"


def field_stage_sql(name: str, source: str) -> list[str]:
    """Columns ``_v_<name>`` (the variant) and ``_k_<name>`` (its kind)."""
    return [f"{source} AS `_v_{name}`", f"schema_of_variant({source}) AS `_k_{name}`"]


def text_stage_sql(name: str) -> str:
    """Column ``_s_<name>``: the text of a JSON string, null for other kinds."""
    return f"CASE WHEN `_k_{name}` = 'STRING' THEN variant_get(`_v_{name}`, '$', 'string') END AS `_s_{name}`"


class Field:
    """SQL snippets over the ``_v_``, ``_k_`` and ``_s_`` columns of a field."""

    def __init__(self, name: str):
        self.v = f"`_v_{name}`"
        self.k = f"`_k_{name}`"
        self.s = f"`_s_{name}`"

    @property
    def present(self) -> str:
        return f"({self.v} IS NOT NULL)"

    @property
    def is_integer(self) -> str:
        return f"({self.k} IN ({_INTEGER_KINDS}))"

    @property
    def is_number(self) -> str:
        return f"({self.k} IN ({_INTEGER_KINDS},'DOUBLE','FLOAT') OR {self.k} LIKE 'DECIMAL%')"

    @property
    def is_numeric_text(self) -> str:
        return f"({self.s} RLIKE '{DECIMAL_TEXT}')"

    def numeric_ok(self) -> str:
        """Absent, null, a JSON number (NaN included) or a numeric string."""
        return f"({self.v} IS NULL OR {self.k} = 'VOID' OR {self.is_number} OR coalesce({self.is_numeric_text}, false))"

    def as_double(self) -> str:
        """Numbers as they are (NaN kept), numeric strings as their number,
        anything else null."""
        return (
            f"CASE WHEN {self.is_number} THEN try_variant_get({self.v}, '$', 'double') "
            f"WHEN {self.is_numeric_text} THEN cast({self.s} AS double) END"
        )

    def as_long(self) -> str:
        """Integral numbers and integral numeric strings as bigint."""
        d = self.as_double()
        return (
            f"CASE WHEN {self.is_integer} THEN try_variant_get({self.v}, '$', 'bigint') "
            f"WHEN ({d}) = floor({d}) THEN try_cast(({d}) AS bigint) END"
        )

    def as_string(self) -> str:
        return self.s

    def python_text(self, double: str | None = None) -> str:
        """The value printed as the consuming program prints the decoded
        object: integers without a point, decimals in shortest form, strings
        as their characters, null as ``None`` and NaN as ``nan``.

        ``double`` is SQL for the number parsed straight to a double; a
        VARIANT keeps decimals exactly but drops the sign of ``-0.0``.
        """
        d = double or f"try_variant_get({self.v}, '$', 'double')"
        return (
            f"CASE WHEN {self.v} IS NULL THEN NULL WHEN {self.k} = 'VOID' THEN 'None' "
            f"WHEN {self.k} = 'STRING' THEN {self.s} "
            f"WHEN {self.is_integer} THEN try_variant_get({self.v}, '$', 'string') "
            f"WHEN {self.is_number} THEN {python_double_text_sql(d)} "
            f"WHEN {self.k} = 'BOOLEAN' THEN initcap(try_variant_get({self.v}, '$', 'string')) "
            f"ELSE to_json({self.v}) END"
        )


def python_double_text_sql(d: str) -> str:
    """A double printed the way Python prints a float: shortest digits with
    at least one digit after the point, ``nan`` and ``inf`` spelled out.
    Plain notation is used between 1e-4 and 1e16, as Python does; the JVM's
    own text already is plain between 1e-3 and 1e7, the common case."""
    plain = f"cast(try_cast({d} AS decimal(38,18)) AS string)"
    trimmed = f"regexp_replace({plain}, '0+$', '')"
    fixed = f"CASE WHEN endswith({trimmed}, '.') THEN concat({trimmed}, '0') ELSE {trimmed} END"
    return (
        f"CASE WHEN isnan({d}) THEN 'nan' WHEN {d} = double('inf') THEN 'inf' "
        f"WHEN {d} = double('-inf') THEN '-inf' WHEN {d} = 0 THEN cast({d} AS string) "
        f"WHEN abs({d}) >= 1e-3 AND abs({d}) < 1e7 THEN cast({d} AS string) "
        f"WHEN abs({d}) >= 1e-4 AND abs({d}) < 1e16 AND {plain} IS NOT NULL THEN {fixed} "
        f"ELSE cast({d} AS string) END"
    )
