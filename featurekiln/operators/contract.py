"""The event contract: topic messages to typed events and back.

A message value is UTF-8 JSON of one event. It is parsed once into a
Variant, which tells an absent field from a JSON null and keeps each value's
JSON type, so the contract can be checked field by field with built-in
expressions. Every message is judged alone; accepted ones become typed,
nested events and rejected ones carry their reasons.

Accepted when: the value is a JSON object; ``event_id`` and ``entity_id``
are strings; ``event_type`` is exactly one of the four lower-case types;
``event_ts`` is ISO-8601 date-time text (its offset converts it to UTC, no
offset means UTC); ``schema_version`` is a string or absent (then the
default version); ``metadata`` is an object with string ``session_id`` and
``page``, ``product_id`` and ``category`` strings, null or absent, ``price``
a number, a numeric string, null or absent, and ``attributes`` an object or
absent (then ``{}``). Unknown fields are ignored; strings are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import iso_utc, parse_iso_utc
from featurekiln.functions.json import is_json_object, parse_json_text
from featurekiln.operators.keys import latest_by_key
from featurekiln.session import stage_table

_V = "_payload"
# A number as text; Spark's own cast would also take "1.5d" and "2f".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _field(obj: Column, name: str) -> Column:
    """A field as a Variant: SQL null when absent, a Variant null for JSON null."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def parse_supported(supported: str) -> list[str]:
    """Comma list of versions: items trimmed, blanks dropped, distinct, sorted."""
    return sorted({item.strip() for item in supported.split(",") if item.strip()})


TOP_FIELDS = ("event_id", "entity_id", "event_type", "event_ts", "schema_version", "metadata")
META_FIELDS = ("session_id", "page", "product_id", "category", "price", "attributes")


def _kind_of(name: str) -> Column:
    return F.schema_of_variant(F.col(name))


def judge_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``accepted``, ``reasons`` and its decoded fields.

    Decoded fields are only meaningful on accepted rows. The work is staged
    so that the JSON is parsed once, each field is extracted once, and each
    field's JSON type is computed once; later stages only combine those.
    """
    text = F.col("value").cast("string")
    passthrough = [c for c in ("key", "value", "topic", "partition", "offset", "timestamp") if c in messages.columns]
    parsed = messages.select(*passthrough, parse_json_text(text).alias(_V))
    v = F.col(_V)
    top = parsed.select(
        *passthrough,
        v.isNotNull().alias("_parsed"),
        is_json_object(v).alias("_is_obj"),
        *[_field(v, name).alias(f"v_{name}") for name in TOP_FIELDS],
    )
    meta = F.col("v_metadata")
    fields = top.select(
        *passthrough,
        "_parsed",
        "_is_obj",
        *[f"v_{name}" for name in TOP_FIELDS if name != "metadata"],
        is_json_object(meta).alias("_meta_obj"),
        *[_field(meta, name).alias(f"m_{name}") for name in META_FIELDS],
    )
    scalars = [f"v_{n}" for n in TOP_FIELDS if n != "metadata"] + [f"m_{n}" for n in META_FIELDS if n != "attributes"]
    typed = fields.select(
        "*",
        *[_kind_of(c).alias(f"k_{c}") for c in scalars],
        is_json_object(F.col("m_attributes")).alias("_attrs_obj"),
    )

    def is_type(col: str, *kinds: str) -> Column:
        return F.coalesce(F.col(f"k_{col}").isin(*kinds), F.lit(False))

    def absent_or_null(col: str) -> Column:
        return F.col(f"k_{col}").isNull() | (F.col(f"k_{col}") == F.lit("VOID"))

    def as_string(col: str) -> Column:
        return F.try_variant_get(F.col(col), "$", "string")

    numeric = is_type("m_price", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.coalesce(
        F.col("k_m_price").startswith("DECIMAL"), F.lit(False)
    )
    price_value = (
        F.when(absent_or_null("m_price"), F.lit(None).cast("double"))
        .when(numeric, F.try_variant_get(F.col("m_price"), "$", "double"))
        .when(is_type("m_price", "STRING"), F.when(as_string("m_price").rlike(NUMBER), as_string("m_price").try_cast("double")))
    )
    parsed_ts = parse_iso_utc(as_string("v_event_ts"))
    staged = typed.select("*", price_value.alias("_price"), parsed_ts.alias("_ts"))
    meta_ok = F.col("_meta_obj")
    checks = [
        (~is_type("v_event_id", "STRING"), "event_id must be a string"),
        (~is_type("v_entity_id", "STRING"), "entity_id must be a string"),
        (
            ~(is_type("v_event_type", "STRING") & as_string("v_event_type").isin(*config.EVENT_TYPES)),
            "event_type must be one of " + ", ".join(config.EVENT_TYPES),
        ),
        (~(is_type("v_event_ts", "STRING") & F.col("_ts").isNotNull()), "event_ts must be an ISO-8601 date-time"),
        (F.col("v_schema_version").isNotNull() & ~is_type("v_schema_version", "STRING"), "schema_version must be a string"),
        (~meta_ok, "metadata must be an object"),
        (meta_ok & ~is_type("m_session_id", "STRING"), "metadata.session_id must be a string"),
        (meta_ok & ~is_type("m_page", "STRING"), "metadata.page must be a string"),
        (meta_ok & ~(absent_or_null("m_product_id") | is_type("m_product_id", "STRING")), "metadata.product_id must be a string"),
        (meta_ok & ~(absent_or_null("m_category") | is_type("m_category", "STRING")), "metadata.category must be a string"),
        (meta_ok & ~absent_or_null("m_price") & F.col("_price").isNull(), "metadata.price must be a number"),
        (meta_ok & F.col("m_attributes").isNotNull() & ~F.col("_attrs_obj"), "metadata.attributes must be an object"),
    ]
    field_reasons = F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))
    reasons = (
        F.when(F.col("value").isNull(), F.array(F.lit("message value is null")))
        .when(~F.col("_parsed"), F.array(F.lit("message value is not valid JSON")))
        .when(~F.col("_is_obj"), F.array(F.lit("message value is not a JSON object")))
        .otherwise(field_reasons)
    )
    attributes_json = F.when(F.col("m_attributes").isNull(), F.lit("{}")).otherwise(F.to_json(F.col("m_attributes")))
    judged = staged.select("*", reasons.alias("reasons"))
    return judged.select(
        *passthrough,
        (F.size("reasons") == 0).alias("accepted"),
        "reasons",
        as_string("v_event_id").alias("event_id"),
        as_string("v_entity_id").alias("entity_id"),
        as_string("v_event_type").alias("event_type"),
        F.col("_ts").alias("event_ts"),
        F.coalesce(as_string("v_schema_version"), F.lit(config.DEFAULT_SCHEMA_VERSION)).alias("schema_version"),
        F.struct(
            as_string("m_session_id").alias("session_id"),
            as_string("m_page").alias("page"),
            as_string("m_product_id").alias("product_id"),
            as_string("m_category").alias("category"),
            F.col("_price").alias("price"),
            attributes_json.alias("attributes_json"),
        ).alias("metadata"),
    )


EVENT_FIELDS = ("event_id", "entity_id", "event_type", "event_ts", "schema_version", "metadata")


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows where ``condition`` holds, without a Filter node.

    The verdict is an expensive expression over the parsed payload. A plain
    filter would be pushed below the projections that parse and check the
    payload, and the optimizer would inline all of that work into the
    filter, evaluating it twice per message. Emitting each row through a
    generator of zero or one element keeps a single evaluation.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))


def enforce_contract(messages: DataFrame) -> DataFrame:
    """Each message with its verdict and the reasons it was rejected."""
    return judge_messages(messages).select("partition", "offset", "accepted", "reasons")


def decode_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed, nested events, defaults applied."""
    judged = judge_messages(messages)
    return keep_rows(judged, F.col("accepted"), ["partition", "offset", *EVENT_FIELDS])


def flatten(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Nested events to the eleven stored raw-event columns."""
    return decoded.select(
        *keep,
        "event_id",
        "entity_id",
        "event_type",
        "event_ts",
        "schema_version",
        "metadata.session_id",
        "metadata.page",
        "metadata.product_id",
        "metadata.category",
        "metadata.price",
        "metadata.attributes_json",
    )


def flatten_events(messages: DataFrame) -> DataFrame:
    return flatten(decode_events(messages))


ARRIVAL = ("partition", "offset", "timestamp")


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted messages flattened, with their partition, offset and broker
    timestamp, which order arrivals."""
    judged = judge_messages(messages)
    return flatten(keep_rows(judged, F.col("accepted"), [*ARRIVAL, *EVENT_FIELDS]), ARRIVAL)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with their reasons, as written to quarantine."""
    judged = judge_messages(messages)
    return keep_rows(judged, ~F.col("accepted"), ["key", "value", "partition", "offset", "timestamp", "reasons"])


def refuse_rejected(rejected: DataFrame) -> None:
    """Fail on the first rejected message, if there is one."""
    first = rejected.select("partition", "offset", "reasons").first()
    if first is not None:
        raise ValueError(
            f"message at partition {first['partition']} offset {first['offset']} "
            f"violates the event contract: {', '.join(first['reasons'])}"
        )


def gate_versions(decoded: DataFrame, supported: str = config.SUPPORTED_SCHEMA_VERSIONS) -> DataFrame:
    """Mark decoded events whose schema version is not supported.

    Versions compare exactly (no trimming), and an empty version is held back.
    """
    allowed = parse_supported(supported)
    version = F.col("schema_version")
    held = (version == F.lit("")) | ~version.isin(*allowed) if allowed else F.lit(True)
    return decoded.withColumn("held_back", F.coalesce(held, F.lit(True)))


def schema_gate(messages: DataFrame, supported: str = config.SUPPORTED_SCHEMA_VERSIONS) -> DataFrame:
    gated = gate_versions(decode_events(messages), supported)
    return gated.select("partition", "offset", "event_id", "schema_version", "held_back")


def message_outcomes(messages: DataFrame, supported: str, later_supported: str) -> DataFrame:
    """Counts of messages per topic and partition by what becomes of them.

    ``rejected`` ones break the contract. The others are ``applied`` if their
    schema version is ``supported``, else ``released`` if it is
    ``later_supported``, else ``held_back``. ``current_events`` are the applied
    or released ones that no later such message of their event replaces.
    """
    judged = judge_messages(messages).select("topic", *ARRIVAL, "accepted", "event_id", "schema_version")
    first = gate_versions(judged, supported).withColumnRenamed("held_back", "_first")
    outcome = F.when(~F.col("accepted"), "rejected").when(~F.col("_first"), "applied").when(~F.col("held_back"), "released").otherwise("held_back")
    judged = stage_table(gate_versions(first, later_supported).select("topic", *ARRIVAL, "event_id", outcome.alias("outcome")), "message_outcomes")
    place = ["topic", "partition"]
    counts = judged.groupBy(*place).agg(
        F.count("*").alias("messages"), *[F.count_if(F.col("outcome") == name).alias(name) for name in ("rejected", "applied", "released", "held_back")]
    )
    order = [F.col(c).desc() for c in ("timestamp", "partition", "offset", "topic")]
    newest = latest_by_key(judged.where(F.col("outcome").isin("applied", "released")), ["event_id"], order)
    current = newest.groupBy(*place).agg(F.count("*").alias("current_events"))
    return counts.join(current, place, "left").withColumn("current_events", F.coalesce("current_events", F.lit(0).cast("bigint")))


def attributes_object(attributes_json: Column) -> Column:
    """Stored attributes as a Variant object; anything that is not a JSON
    object (null, other JSON, non-JSON text) becomes ``{}``."""
    parsed = parse_json_text(attributes_json)
    return F.when(is_json_object(parsed), parsed).otherwise(F.parse_json(F.lit("{}")))


def finite_price(price: Column) -> Column:
    """Price for JSON output: NaN and infinities have no JSON form, so they
    are written as null."""
    return F.when(F.isnan(price) | (F.abs(price) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(price)


JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def event_payload(current: DataFrame) -> Column:
    """The wire-form event of a stored row, as a struct."""
    return F.struct(
        F.col("event_id"),
        F.col("entity_id"),
        F.col("event_type"),
        iso_utc(F.col("event_ts")).alias("event_ts"),
        F.col("schema_version"),
        F.struct(
            F.col("session_id"),
            F.col("page"),
            F.col("product_id"),
            F.col("category"),
            finite_price(F.col("price")).alias("price"),
            attributes_object(F.col("attributes_json")).alias("attributes"),
        ).alias("metadata"),
    )


def encode_events(current: DataFrame) -> DataFrame:
    """Events as messages: key = entity id bytes, value = the event's JSON."""
    return current.select(
        F.col("entity_id").cast("binary").alias("key"),
        F.to_json(event_payload(current), JSON_OPTIONS).cast("binary").alias("value"),
    )
