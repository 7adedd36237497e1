"""Meter messages: topic selection, payload decoding, validation and encoding.

A message is ``(topic, payload, received_at)`` with a UTF-8 JSON object as
payload. Decoding runs entirely in JVM expressions:

1. invalid UTF-8 bytes are dropped; genuine U+FFFD characters stay;
2. the text is parsed once with ``from_json`` into a struct whose known keys are
   ``VARIANT`` values, so each value keeps its JSON type (string ``"0"`` is a
   meter id, number ``0`` is not), a repeated key keeps its last value and a
   bare ``NaN`` is a number; unknown keys are skipped;
3. the text must be exactly one object. The parser would ignore what follows an
   object, so the text is parsed as the first element of an array whose second
   and last element is a mark: text after the object moves or removes the mark.

Meter id and timestamp follow truthiness rules: a value counts when it is not
null, false, zero, an empty string, an empty list or an empty object.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions.text import TOPIC_PREFIX, topic_for
from gridlake.sources.files import stream_location
from gridlake.schema import MEASURE_DECIMALS, MEASURES, MESSAGES, PAYLOAD, PAYLOAD_KEYS

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_MARK = "_end_of_payload"
_QUOTED_WORD = '^"(NaN|[+-]?Infinity|[+-]?INF)"$'
# ISO-8601 date-time: 'T' or a space between date and time, optional seconds,
# fraction and offset ('Z', '+hh', '+hh:mm' or '+hhmm').
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
# A number as text, surrounding blanks allowed: decimal, or the word for a value that isn't a number.
NUMBER_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|-?infinity))\s*$"


def read_messages(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet at ``path``, as a batch or as a file stream."""
    if stream:
        reader = spark.readStream.schema(MESSAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        reader, location = stream_location(spark, reader, path)
        return reader.parquet(location)
    messages, cores = spark.read.schema(MESSAGES).parquet(path), spark.sparkContext.defaultParallelism
    # Decoding is heavy for its input: a small file is spread over all cores.
    return messages if messages.rdd.getNumPartitions() >= cores else messages.repartition(cores)


def read_kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic_pattern: str = r"energy/meters.*",
    starting_offsets: str = "latest",
) -> DataFrame:
    """Messages from Kafka as a stream of ``(topic, payload, received_at)``.

    Kafka's record timestamp stands for the arrival time. Needs the
    ``spark-sql-kafka`` connector on the cluster's classpath. Kafka topic names
    cannot hold '/', so a bridge from MQTT usually maps levels to '.'; pass the
    pattern that matches the bridged names and, where needed, map the topic
    back before :func:`read_meter_topics`.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", topic_pattern)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )


def read_meter_topics(messages: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Messages a subscriber to ``<prefix>/#`` receives: topic equal to the
    prefix or starting with ``prefix + '/'``, exact and case-sensitive.
    Works on batch and streaming DataFrames alike."""
    t = F.col("topic")
    return messages.filter((t == F.lit(prefix)) | t.startswith(prefix + "/"))


def payload_text(payload: Column) -> Column:
    """Payload bytes as text with invalid UTF-8 bytes dropped.

    Where some are invalid, genuine U+FFFD characters are first written as JSON
    escapes, so that only the marks of invalid bytes are removed.
    """
    text = payload.cast("string")
    mark = F.lit("\ufffd")
    kept = F.replace(text, mark, F.lit("\\ufffd"))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(kept), mark, F.lit("")))


def _parsed(payload: Column, mark: str, as_text: list[str]) -> Column:
    """The payload's known fields, then the mark, as the elements of an array."""
    fields = [T.StructField(f.name, T.StringType()) if f.name in as_text else f for f in PAYLOAD.fields]
    parts = T.ArrayType(T.StructType([*fields, T.StructField(_MARK, T.StringType())]))
    return F.from_json(F.concat(F.lit("["), payload_text(payload), F.lit(f',{{"{_MARK}":"{mark}"}}]')), parts, JSON_OPTIONS)


def _decoded(messages: DataFrame, as_text: list[str] = []) -> DataFrame:
    """Messages with ``_p``, the payload's known fields, and ``_is_object``, whether it is one JSON object.

    Fields named in ``as_text`` are text (a string's content, else the value's JSON), which is faster than VARIANT.
    """
    mark = uuid.uuid4().hex
    parsed = messages.withColumn("_parts", _parsed(F.col("payload"), mark, as_text))
    first, last = F.get("_parts", F.lit(0)), F.get("_parts", F.lit(1))
    one = (F.size("_parts") == 2) & first.isNotNull() & (last[_MARK] == mark)
    return parsed.withColumn("_p", first).withColumn("_is_object", F.coalesce(one, F.lit(False)))


def _computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, behind a generator of one row each.

    Catalyst can't push a later filter below a generator, so what the columns
    are computed from is computed once, not again inside the filter.
    """
    return rows.select(F.inline(F.array(F.struct(*[F.col(c) for c in rows.columns]))))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return F.regexp_like(kind, F.lit(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"))


def json_type(v: Column, k: Column | None = None) -> Column:
    """JSON type of a variant value: string, number, boolean, object, array or null."""
    k = _kind(v) if k is None else k
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(k == "STRING", "string")
        .when(k == "BOOLEAN", "boolean")
        .when(k == "VOID", "null")
        .when(k.startswith("OBJECT"), "object")
        .when(k.startswith("ARRAY"), "array")
        .when(_is_number(k), "number")
        .otherwise(F.lower(k))
    )


def truthy(v: Column, k: Column | None = None) -> Column:
    """Python truthiness of a decoded JSON value (absent counts as false)."""
    k = _kind(v) if k is None else k
    return F.coalesce(
        F.when(v.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(k == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(_is_number(k), F.try_variant_get(v, "$", "double") != F.lit(0.0))
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .when(k.startswith("ARRAY"), F.to_json(v) != "[]")
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def as_text(v: Column, k: Column | None = None) -> Column:
    """A JSON value rendered as Python's ``str()`` would: strings unchanged,
    integers of up to 38 digits in decimal, other numbers in shortest round-trip
    form ('7.0'), booleans as 'True'/'False'. Lists and objects are rendered as
    JSON text."""
    k = _kind(v) if k is None else k
    d = F.try_variant_get(v, "$", "double")
    float_text = F.when(
        (F.abs(d) < F.lit(1e16)) & (d == F.floor(d)), F.format_string("%.1f", d)
    ).otherwise(d.cast("string"))
    return (
        F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
        .when(k == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "long").cast("string"))
        .when(k.rlike(r"^DECIMAL\(\d+,0\)$") & (F.abs(d) >= F.lit(2.0**63)), F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
        .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), float_text)
        .when(k == "VOID", F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Decode payloads into their known fields.

    Adds ``valid_json`` (exactly one JSON object) and, per known key, the value
    as text (``<key>``) and its JSON type (``<key>_type``, null when absent).
    Unknown keys are ignored.
    """
    d = _decoded(messages)
    cols = [F.col("topic"), F.col("payload"), F.col("received_at"), F.col("_is_object").alias("valid_json")]
    for key in PAYLOAD_KEYS:
        v = F.when(F.col("_is_object"), F.col(f"_p.{key}"))
        cols.append(F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v)).alias(key))
        cols.append(json_type(v).alias(f"{key}_type"))
    return d.select(*cols)


def _field(key: str, p: str = "_p", kinds: bool = False) -> tuple[Column, Column | None]:
    """A payload field and, when the kinds were staged as columns, its JSON kind."""
    if kinds:
        return F.col(f"v_{key}"), F.col(f"k_{key}")
    return F.col(f"{p}.{key}"), None


def _meter_id(p: str = "_p", kinds: bool = False) -> Column:
    out = None
    for key in ("meter_id", "id", "meter"):
        v, k = _field(key, p, kinds)
        pick = F.when(truthy(v, k), as_text(v, k))
        out = pick if out is None else F.coalesce(out, pick)
    return out


def _chosen_time(p: str = "_p", kinds: bool = False) -> tuple[Column, Column]:
    ts, kts = _field("timestamp", p, kinds)
    tm, ktm = _field("time", p, kinds)
    use_ts = truthy(ts, kts)
    kts = _kind(ts) if kts is None else kts
    ktm = _kind(tm) if ktm is None else ktm
    return F.when(use_ts, ts).otherwise(tm), F.when(use_ts, kts).otherwise(ktm)


def _parse_time(v: Column, k: Column) -> Column:
    s = F.try_variant_get(v, "$", "string")
    ok = (k == "STRING") & s.rlike(ISO_DATETIME)
    return F.when(ok, s.try_cast("timestamp"))


def _time_from_arrival(p: str = "_p", kinds: bool = False) -> Column:
    v, k = _chosen_time(p, kinds)
    return v.isNull() | (k == "VOID")


def resolve_meter_id(messages: DataFrame) -> DataFrame:
    """Meter id of each message that is one JSON object: the first truthy of
    ``meter_id``, ``id`` and ``meter``, as text; null when none is truthy."""
    d = _decoded(messages).select("topic", "payload", "received_at", _meter_id().alias("meter_id"), "_is_object")
    return _computed_once(d).filter("_is_object").drop("_is_object")


def resolve_timestamp(messages: DataFrame) -> DataFrame:
    """Event time of each message that is one JSON object.

    ``timestamp`` if truthy, else ``time``; an absent or null choice falls back
    to ``received_at`` (``from_arrival`` true). Text is read as ISO-8601 with
    'T' or a space, converted to UTC when it carries an offset and taken as UTC
    otherwise; empty text, numbers and other text give null.
    """
    arrival = _time_from_arrival()
    d = _decoded(messages).select(
        "topic",
        "payload",
        "received_at",
        F.when(arrival, F.col("received_at")).otherwise(_parse_time(*_chosen_time())).alias("timestamp"),
        arrival.alias("from_arrival"),
        "_is_object",
    )
    return _computed_once(d).filter("_is_object").drop("_is_object")


def _measure(text: Column, key: str) -> tuple[Column, Column]:
    """(value, ok) for one measure: absent or null, a number, or text holding a number.

    A bare NaN or infinity arrives in quotes, as would a string that has quotes
    of its own; only then is the payload parsed again to tell them apart.
    """
    bare = F.when(text.rlike(_QUOTED_WORD), F.coalesce(_is_number(_kind(F.get(_parsed(F.col("payload"), "", []), F.lit(0))[key])), F.lit(False)))
    number = text.rlike(NUMBER_TEXT) | F.coalesce(bare, F.lit(False))
    return F.when(number, F.btrim(text, F.lit('" ')).try_cast("double")), text.isNull() | number


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its resolved reading and a ``reason``: null when the
    message is accepted, else 'invalid_json', 'missing_meter_id' or 'bad_value'
    (the first that applies). One pass; the topic is not consulted.
    """
    d = _decoded(messages, as_text=MEASURES)
    typed = [k for k in PAYLOAD_KEYS if k not in MEASURES]
    staged = d.select(
        "topic",
        "payload",
        "received_at",
        "_is_object",
        *[F.col(f"_p.{k}").alias(f"v_{k}") for k in PAYLOAD_KEYS],
        *[_kind(F.col(f"_p.{k}")).alias(f"k_{k}") for k in typed],
    )
    meter = _meter_id(kinds=True)
    arrival = _time_from_arrival(kinds=True)
    ts = F.when(arrival, F.col("received_at")).otherwise(_parse_time(*_chosen_time(kinds=True)))
    fields = [F.col("topic"), F.col("payload"), F.col("received_at"), meter.alias("meter_id"), ts.alias("timestamp")]
    oks = []
    for m in MEASURES:
        value, ok = _measure(F.col(f"v_{m}"), m)
        fields.append(value.alias(m))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    reason = (
        F.when(~F.col("_is_object"), "invalid_json")
        .when(meter.isNull(), "missing_meter_id")
        .when(ts.isNull() | ~all_ok, "bad_value")
    )
    return _computed_once(staged.select(*fields, reason.alias("reason")))


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted messages as readings, with topic and received_at kept."""
    return classified.filter(F.col("reason").isNull()).select(
        "topic", "received_at", "meter_id", "timestamp", *MEASURES
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages with the reason, for a quarantine table."""
    return classified.filter(F.col("reason").isNotNull()).select("topic", "payload", "received_at", "reason")


def validate_readings(messages: DataFrame) -> DataFrame:
    """Messages that make a storable reading, as readings (topic and received_at kept)."""
    return accepted(classify_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that validation rejects, each with its reason."""
    return rejected(classify_messages(messages))


def encode_messages(r: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Readings as the messages a meter publishes: ``(topic, payload)``.

    The payload is one JSON object with the meter id, an ISO timestamp in UTC
    with microseconds and no offset, and the five measures rounded to wire
    precision (null stays null, and NaN and infinities are bare words).
    """
    body = F.struct(
        F.col("meter_id").alias("meter_id"),
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        *[F.round(F.col(m), MEASURE_DECIMALS[m]).alias(m) for m in MEASURES],
    )
    quoted = f'"({"|".join(MEASURES)})":"(NaN|-?Infinity)"'
    return r.select(
        topic_for("meter_id", prefix).alias("topic"),
        F.regexp_replace(F.to_json(body, {"ignoreNullFields": "false"}), quoted, '"$1":$2').alias("payload"),
    )
