"""Decoding and validation of topic messages.

Each message value is decoded once (UTF-8, then JSON into a VARIANT) and every
check is a column expression, so validation of the largest table stays in
whole-stage generated code and streams as well as it batches.

Raw-topic readings are checked in this order, the first failure giving the
reason: ``null_value``, ``bad_utf8``, ``bad_json``, ``not_object``,
``missing_key`` (all ten keys must be present; values may be null),
``bad_city`` (a string of 1 to 50 code points), ``bad_observed_at`` (a real
minute written ``yyyy-MM-ddTHH:mm``), ``bad_number`` (each numeric field null,
a JSON number, NaN included, or a string holding a decimal number).

Aggregated-topic updates: ``null_value``, ``bad_utf8``, ``bad_json``,
``not_object``, ``bad_key`` (key bytes before the 8-byte window start are not
UTF-8), ``missing_bound`` (a window bound null, not an integer or outside the years 1
to 9999),
``bad_city`` (over 50 code points), ``bad_number`` (an average or the count is
not numeric).  Each update field is read from its upper-case name when that
name is present, even with a null, else from the lower-case name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions import clocks, jsonvals, keys
from gustline.schemas import (
    MAX_CITY_LENGTH,
    NUMERIC_FIELDS,
    READING_FIELDS,
    UPDATE_AVERAGES,
    UPDATE_FIELDS,
)

POSITION_COLUMNS = ("topic", "topic_partition", "msg_offset", "msg_ts", "msg_key", "msg_value")


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once before any later filter.

    Catalyst pushes a filter below the projections that define its columns by
    inlining their expressions, which would run the JSON parse once per
    reference inside the filter.  Columns produced by a generator are opaque
    to that rewrite, so passing each row through ``inline`` of a one-row array
    keeps filters above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def with_objects(df: DataFrame, names, lower_names=()) -> DataFrame:
    """Add ``_obj``, the keys ``names`` of the JSON object in ``_text``, and
    ``_low`` with the keys ``lower_names``; null for any other text.

    Struct fields match without case, so each spelling has a struct of its own.
    """
    parses = {"_obj": names} | ({"_low": lower_names} if lower_names else {})
    df = df.selectExpr("*", *[f"{jsonvals.objects_sql('_text', keys_)} AS {c}s" for c, keys_ in parses.items()])
    df = df.selectExpr("*", *[f"{jsonvals.only_object_sql(f'{c}s', '_text')} AS {c}" for c in parses])
    return df.drop(*[f"{c}s" for c in parses])


def _parsed(env: DataFrame, names=(), lower_names=()) -> DataFrame:
    """Envelope plus its value as UTF-8 text (``_text``) and the keys
    ``names`` parsed from it (``_obj``; ``_low`` for ``lower_names``).

    ``_is_json`` and ``_is_object`` classify the value.  Only values the
    struct parse rejects are parsed a second time, into a VARIANT, to tell
    malformed JSON from JSON that is not an object.
    """
    staged = env.select(*POSITION_COLUMNS).withColumn("_text", jsonvals.utf8_text(F.col("msg_value")))
    staged = with_objects(staged, names, lower_names)
    staged = staged.selectExpr(
        "*",
        f"_obj IS NOT NULL OR {jsonvals.is_json_sql('_text')} AS _is_json",
        "_obj IS NOT NULL AS _is_object",
    )
    return materialized(staged)


def _with_fields(df: DataFrame, sources: dict) -> DataFrame:
    """Add ``_v_``, ``_k_`` and ``_s_`` columns for each field (see
    ``jsonvals.Field``), in two projections so each kind is computed once."""
    df = df.selectExpr("*", *[e for name, src in sources.items() for e in jsonvals.field_stage_sql(name, src)])
    return df.selectExpr("*", *[jsonvals.text_stage_sql(name) for name in sources])


def _envelope_reason(checks: list[tuple[str, str]]) -> str:
    """SQL of the first failing check: value present, UTF-8, JSON, an object,
    then ``checks`` (failure condition, reason) in order."""
    whens = [
        ("msg_value IS NULL", "null_value"),
        ("_text IS NULL", "bad_utf8"),
        ("NOT _is_json", "bad_json"),
        ("NOT _is_object", "not_object"),
        *checks,
    ]
    return "CASE " + " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in whens) + " END"


def _all(conditions) -> str:
    return "(" + " AND ".join(conditions) + ")"


def decode_readings(env: DataFrame, keep_values: bool = False) -> DataFrame:
    """Raw-topic envelopes with their reading fields, ``reason`` and ``valid``.

    Output columns: the position columns, ``reason`` (null when storage
    accepts the record), ``valid``, ``city`` (the value's text, exactly as
    sent), the eight numeric fields as double (NaN kept, numeric strings as
    their number), ``observed_at`` (text) and ``observed_wall`` (the text's
    minute as a UTC instant, no zone shift).  With ``keep_values`` each
    field's printed form is kept too, as ``text_<field>``.
    """
    df = _with_fields(_parsed(env, READING_FIELDS), {n: f"_obj.`{n}`" for n in READING_FIELDS})
    fields = {name: jsonvals.Field(name) for name in READING_FIELDS}
    extra = []
    if keep_values:
        numbers = ", ".join(f"`{n}`: double" for n in NUMERIC_FIELDS)
        df = df.selectExpr("*", f"from_json(_text, 'struct<{numbers}>') AS _dbl")
        extra = [
            f"{fields[n].python_text(f'_dbl.`{n}`' if n in NUMERIC_FIELDS else None)} AS `text_{n}`"
            for n in READING_FIELDS
        ]
    df = df.selectExpr(
        *POSITION_COLUMNS,
        "_text",
        "_is_json",
        "_is_object",
        f"{fields['city'].as_string()} AS city",
        f"{fields['observed_at'].as_string()} AS observed_at",
        *[f"{fields[n].as_double()} AS {n}" for n in NUMERIC_FIELDS],
        f"{_all(fields[n].numeric_ok() for n in NUMERIC_FIELDS)} AS _numbers_ok",
        f"{_all(f.present for f in fields.values())} AS _keys_ok",
        *extra,
    )
    df = df.selectExpr("*", f"{clocks.wallclock_sql('observed_at')} AS observed_wall")
    reason = _envelope_reason(
        [
            ("NOT _keys_ok", "missing_key"),
            (f"city IS NULL OR char_length(city) < 1 OR char_length(city) > {MAX_CITY_LENGTH}", "bad_city"),
            ("observed_wall IS NULL", "bad_observed_at"),
            ("NOT _numbers_ok", "bad_number"),
        ]
    )
    df = df.selectExpr("*", f"{reason} AS reason").withColumn("valid", F.col("reason").isNull())
    return materialized(df.drop("_text", "_is_json", "_is_object", "_numbers_ok", "_keys_ok"))


def _in_range(ms: str) -> str:
    """Whether epoch milliseconds lie in the years 1 to 9999."""
    return f"({ms} BETWEEN -62135596800000 AND 253402300799999)"


def decode_updates(env: DataFrame) -> DataFrame:
    """Aggregated-topic envelopes with their update fields, ``reason`` and
    ``valid``.  Fields of rejected records are null.

    Output columns: the position columns, ``reason``, ``valid``, ``city``
    (from the windowed key; ``unknown`` when the key holds no city),
    ``window_start_ms``, ``window_end_ms``, ``window_start``, ``window_end``,
    the three averages and ``reading_count``.
    """
    sources = {
        n: f"CASE WHEN _obj.`{n.upper()}` IS NOT NULL THEN _obj.`{n.upper()}` ELSE _low.`{n}` END"
        for n in UPDATE_FIELDS
    }
    parsed = _parsed(env, [n.upper() for n in UPDATE_FIELDS], UPDATE_FIELDS)
    df = _with_fields(parsed, sources)
    fields = {name: jsonvals.Field(name) for name in UPDATE_FIELDS}
    has_city = "(msg_key IS NOT NULL AND octet_length(msg_key) > 8)"
    df = df.selectExpr(
        *POSITION_COLUMNS,
        "_text",
        "_is_json",
        "_is_object",
        f"CASE WHEN {has_city} THEN try_validate_utf8(cast(substring(msg_key, 1, octet_length(msg_key) - 8) AS string)) END AS _key_city",
        f"{has_city} AS _has_city",
        f"{fields['window_start'].as_long()} AS _start",
        f"{fields['window_end'].as_long()} AS _end",
        *[f"{fields[n].as_double()} AS _{n}" for n in UPDATE_AVERAGES],
        f"{fields['reading_count'].as_long()} AS _reading_count",
        f"{_all(fields[n].numeric_ok() for n in UPDATE_AVERAGES + ('reading_count',))} AS _numbers_ok",
    )
    df = df.selectExpr("*", f"CASE WHEN _has_city THEN _key_city ELSE '{keys.UNKNOWN_CITY}' END AS _city")
    reason = _envelope_reason(
        [
            ("_has_city AND _key_city IS NULL", "bad_key"),
            (f"_start IS NULL OR _end IS NULL OR NOT {_in_range('_start')} OR NOT {_in_range('_end')}", "missing_bound"),
            (f"char_length(_city) > {MAX_CITY_LENGTH}", "bad_city"),
            ("NOT _numbers_ok", "bad_number"),
        ]
    )
    df = df.selectExpr("*", f"{reason} AS reason")
    ok = "reason IS NULL"
    out = df.selectExpr(
        *POSITION_COLUMNS,
        "reason",
        f"{ok} AS valid",
        f"CASE WHEN {ok} THEN _city END AS city",
        f"CASE WHEN {ok} THEN _start END AS window_start_ms",
        f"CASE WHEN {ok} THEN _end END AS window_end_ms",
        f"CASE WHEN {ok} THEN timestamp_millis(_start) END AS window_start",
        f"CASE WHEN {ok} THEN timestamp_millis(_end) END AS window_end",
        *[f"CASE WHEN {ok} THEN _{n} END AS {n}" for n in UPDATE_AVERAGES],
        f"CASE WHEN {ok} THEN _reading_count END AS reading_count",
    )
    return materialized(out)


def typed_readings(env: DataFrame) -> DataFrame:
    """The raw topic as typed readings keyed by the message key.

    A record is kept when its key is valid UTF-8, its value is UTF-8 text of a
    JSON object and each numeric field is absent, null, a number (NaN allowed)
    or a numeric string.  ``city`` is the key text, exactly; the value's city
    is ignored.  ``record_ts`` is the creation time ``msg_ts``.
    """
    names = NUMERIC_FIELDS + ("observed_at",)
    df = _parsed(env, names).where("_is_object")
    df = _with_fields(df, {n: f"_obj.`{n}`" for n in names})
    fields = {name: jsonvals.Field(name) for name in names}
    df = df.selectExpr(
        "*",
        "try_validate_utf8(cast(msg_key AS string)) AS _key_text",
        f"{_all(fields[n].numeric_ok() for n in NUMERIC_FIELDS)} AS _numbers_ok",
    )
    return materialized(df).where("_key_text IS NOT NULL AND _numbers_ok").selectExpr(
        "topic",
        "topic_partition",
        "msg_offset",
        "msg_ts AS record_ts",
        "_key_text AS city",
        *[f"{fields[n].as_double()} AS {n}" for n in NUMERIC_FIELDS],
        f"{fields['observed_at'].as_string()} AS observed_at",
    )


def value_objects(env: DataFrame) -> DataFrame:
    """Envelopes whose value is UTF-8 text of a JSON object, with that text
    (``value_text``) and the observation time text in it (``observed_at``)."""
    df = _with_fields(_parsed(env, ["observed_at"]).where("_is_object"), {"observed_at": "_obj.`observed_at`"})
    return df.selectExpr(*POSITION_COLUMNS, "_text AS value_text", f"{jsonvals.Field('observed_at').as_string()} AS observed_at")
