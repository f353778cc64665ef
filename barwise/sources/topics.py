"""Messages on the broker topics: decoding, encoding and contract checks.

Messages are stored as rows ``(topic, partition, offset, msg_key, payload,
broker_ts)`` with a UTF-8 JSON payload. Decoding parses the payload once into a
VARIANT, which keeps each value's JSON type: a quoted number is a string, not a
number, and a JSON null differs from an absent key. Producers may write bare
``NaN`` and ``Infinity``, which strict JSON rejects; those tokens are replaced by
0 before parsing (so the key still reads as a number) and their values are read
back from the text.

Everything here is a column expression, so the same code serves batch reads of
the stored topic and Structured Streaming reads of a live one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BARE_NON_FINITE = r"(?<=:\s{0,16})-?(Infinity|NaN)(?=\s*[,}])"
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

RAW_TOPIC = "stock.raw"
TICK_TOPIC = "stock.ticks"
FEATURE_TOPIC = "stock.features"
ALERT_TOPIC = "drift.alerts"
RETRAIN_TOPIC = "retrain.trigger"

# Keys of a feature message, in model order, as producers spell them.
FEATURE_MESSAGE_KEYS = [
    "MA_10",
    "MA_50",
    "SMA_20",
    "EMA_20",
    "Return",
    "Volume_Change",
    "Lag_1",
    "Lag_2",
    "Volatility",
]


def has_non_finite_text(payload: Column) -> Column:
    """A cheap pre-check: only payloads holding these words can carry bare NaN or Infinity."""
    return payload.contains("Infinity") | payload.contains("NaN")


def strict_payload(payload: Column) -> Column:
    """The payload with bare NaN and Infinity values replaced by 0 so strict JSON accepts it."""
    return F.when(has_non_finite_text(payload), F.regexp_replace(payload, BARE_NON_FINITE, "0")).otherwise(payload)


class Message:
    """Column accessors over one parsed JSON payload."""

    def __init__(self, payload: Column, variant: Column | None = None, strict: Column | None = None):
        self.payload = payload
        self.strict = strict if strict is not None else strict_payload(payload)
        self.variant = variant if variant is not None else F.try_parse_json(self.strict)

    @property
    def is_object(self) -> Column:
        return F.coalesce(F.schema_of_variant(self.variant).startswith("OBJECT"), F.lit(False))

    @property
    def keys(self) -> Column:
        return F.json_object_keys(self.strict)

    def json_type(self, key: str) -> Column:
        """JSON type name of ``key`` (e.g. STRING, BIGINT, DECIMAL(4,1), VOID for null); null when absent."""
        return F.schema_of_variant(F.variant_get(self.variant, f"$.{key}", "variant"))

    def present(self, key: str) -> Column:
        return self.json_type(key).isNotNull()

    def is_number(self, key: str) -> Column:
        return F.coalesce(self.json_type(key).rlike(NUMERIC_TYPE), F.lit(False))

    def is_string(self, key: str) -> Column:
        return F.coalesce(self.json_type(key) == "STRING", F.lit(False))

    def text(self, key: str) -> Column:
        """The value as text when it is a JSON string, else null."""
        return F.when(self.is_string(key), F.try_variant_get(self.variant, f"$.{key}", "string"))

    def scalar_text(self, key: str) -> Column:
        """Any non-null scalar as text (numbers in their JSON spelling)."""
        t = self.json_type(key)
        return F.when(
            t.isNotNull() & (t != "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY"),
            F.try_variant_get(self.variant, f"$.{key}", "string"),
        )

    def number(self, key: str) -> Column:
        """The value as a double when it is a JSON number (bare NaN and Infinity included), else null."""
        bare = F.when(
            has_non_finite_text(self.payload),
            F.regexp_extract(self.payload, rf'"{key}"\s*:\s*(-?Infinity|NaN)\s*[,}}]', 1),
        )
        return F.when(F.coalesce(bare != "", F.lit(False)), bare.try_cast("double")).when(
            self.is_number(key), F.try_variant_get(self.variant, f"$.{key}", "double")
        )


def messages(topics: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic."""
    return topics.filter(F.col("topic") == topic)


def parsed(topics: DataFrame, topic: str) -> tuple[DataFrame, Message]:
    """Rows of one topic with the payload parsed once into ``_strict`` and ``_v`` columns."""
    rows = messages(topics, topic).withColumn("_strict", strict_payload(F.col("payload")))
    rows = rows.withColumn("_v", F.try_parse_json(F.col("_strict")))
    return rows, Message(F.col("payload"), F.col("_v"), F.col("_strict"))


def event_time(m: Message, key: str = "timestamp") -> Column:
    """UTC time from ISO text (offset applied, naive text read as UTC) or epoch seconds; else null."""
    text = m.text(key)
    iso = F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))
    seconds = m.number(key)
    from_number = F.when(
        (seconds.isNotNull()) & ~F.isnan(seconds) & (F.abs(seconds) < F.lit(1e11)),
        F.timestamp_micros(F.round(seconds * 1_000_000).cast("long")),
    )
    return F.coalesce(iso, from_number)


def decode_raw(
    topics: DataFrame, load_time: Column | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(decoded raw bar events, quarantined messages) from ``stock.raw`` rows.

    A message is quarantined when its payload is not a JSON object or its symbol
    is absent, null or empty. Prices are JSON numbers (quoted numbers give null);
    volume is truncated toward zero. ``keep`` names source columns to carry along
    (such as ``broker_ts`` for arrival order).
    """
    raw, m = parsed(topics, RAW_TOPIC)
    symbol = m.scalar_text("symbol")
    ok = m.is_object & symbol.isNotNull() & (symbol != "")
    tagged = raw.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    volume = m.number("volume")
    decoded = tagged.filter("_ok").select(
        "partition",
        "offset",
        *keep,
        symbol.alias("symbol"),
        event_time(m).alias("ts"),
        *[m.number(c).alias(c) for c in ["open", "high", "low", "close"]],
        F.when(~F.isnan(volume), volume.try_cast("long")).alias("volume"),
        (load_time if load_time is not None else F.current_timestamp()).alias("ingestion_time"),
    )
    quarantined = tagged.filter(~F.col("_ok")).select("topic", "partition", "offset", "payload", "broker_ts")
    return decoded, quarantined


def decode_ticks(
    topics: DataFrame, watchlist: Sequence[str] | str | None = None, clock: Column | None = None
) -> DataFrame:
    """Raw bar events from ``stock.ticks`` messages: every price is the tick price, volume 0.

    Messages that are not objects, lack symbol or price, carry an empty symbol,
    or a price that is neither a number nor text of a number are skipped. A
    missing time takes the processing time.
    """
    rows, m = parsed(topics, TICK_TOPIC)
    symbol = m.scalar_text("symbol")
    price = F.coalesce(m.number("price"), m.text("price").try_cast("double"))
    ok = m.is_object & symbol.isNotNull() & (symbol != "") & price.isNotNull()
    if watchlist is not None:
        items = watchlist.split(",") if isinstance(watchlist, str) else list(watchlist)
        allowed = sorted({s.strip().upper() for s in items if s.strip()})
        ok = ok & symbol.isin(allowed)
    now = clock if clock is not None else F.current_timestamp()
    ts = F.when(m.present("timestamp"), event_time(m)).otherwise(now)
    return rows.filter(F.coalesce(ok, F.lit(False))).select(
        "partition",
        "offset",
        symbol.alias("symbol"),
        ts.alias("ts"),
        *[price.alias(c) for c in ["open", "high", "low", "close"]],
        F.lit(0).cast("long").alias("volume"),
    )


def decode_alerts(topics: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Alert-table rows from ``drift.alerts`` messages that are JSON objects; type and severity are dropped."""
    rows, m = parsed(topics, ALERT_TOPIC)
    now = load_time if load_time is not None else F.current_timestamp()
    stamp = F.coalesce(m.scalar_text("timestamp"), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return rows.filter(m.is_object).select(
        "partition",
        "offset",
        stamp.alias("timestamp"),
        m.scalar_text("metric").alias("metric"),
        m.number("z_score").alias("z_score"),
        m.number("value").alias("value"),
        m.number("threshold").alias("threshold"),
        m.scalar_text("symbol").alias("symbol"),
    )


def retrain_requests(alerts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Alerts that trigger retraining: severity HIGH in any case; a missing symbol is UNKNOWN."""
    rows, m = parsed(alerts, ALERT_TOPIC)
    symbol = m.scalar_text("symbol")
    return rows.filter(
        m.is_object & F.coalesce(F.upper(m.scalar_text("severity")) == "HIGH", F.lit(False))
    ).select(
        "partition",
        "offset",
        *keep,
        F.when(symbol.isNull() | (symbol == ""), F.lit("UNKNOWN")).otherwise(symbol).alias("symbol"),
        m.scalar_text("metric").alias("metric"),
    )


def decode_features(topics: DataFrame) -> DataFrame:
    """Feature messages as typed columns under their message names, with arrival order fields."""
    rows, m = parsed(topics, FEATURE_TOPIC)
    symbol = m.scalar_text("symbol")
    ok = m.is_object & symbol.isNotNull() & (symbol != "")
    return rows.filter(F.coalesce(ok, F.lit(False))).select(
        "partition",
        "offset",
        "broker_ts",
        symbol.alias("symbol"),
        m.scalar_text("timestamp").alias("timestamp"),
        event_time(m).alias("ts"),
        m.number("close").alias("close"),
        *[m.number(k).alias(k) for k in FEATURE_MESSAGE_KEYS],
    )


def encode(df: DataFrame, key: str | None, fields: Sequence[str | Column]) -> DataFrame:
    """``msg_key`` and JSON ``payload`` columns; no key for unkeyed topics such as alerts."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(
        key_col.alias("msg_key"),
        F.to_json(F.struct(*fields)).alias("payload"),
    )


def contract_check(
    m: Message,
    required: dict[str, str],
    optional: dict[str, str],
    extra_rules: Sequence[tuple[str, Column]] = (),
    strict: bool = False,
) -> tuple[Column, Column]:
    """(valid, violations) of one message against a flat JSON contract.

    ``required`` and ``optional`` map keys to ``"string"`` or ``"number"``.
    Optional keys are allowed (and type-checked) unless ``strict``, in which case
    they count as extra keys. ``extra_rules`` are (code, condition) pairs built
    on the same ``Message``. Violations are sorted ascending; a payload that is
    not a JSON object has the single code ``not_json``.
    """
    allowed = dict(required) if strict else {**required, **optional}
    codes: list[Column] = []
    for key in required:
        codes.append(F.when(~m.present(key), F.lit(f"missing:{key}")))
    for key, kind in allowed.items():
        right = m.is_number(key) if kind == "number" else m.is_string(key)
        codes.append(F.when(m.present(key) & ~right, F.lit(f"type:{key}")))
    for code, cond in extra_rules:
        codes.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(code)))
    extras = F.transform(
        F.array_except(m.keys, F.array(*[F.lit(k) for k in allowed])), lambda k: F.concat(F.lit("extra:"), k)
    )
    found = F.array_sort(F.concat(F.filter(F.array(*codes), lambda c: c.isNotNull()), extras))
    violations = F.when(m.is_object, found).otherwise(F.array(F.lit("not_json")))
    return F.size(violations) == 0, violations


def _timestamp_rule(m: Message) -> Column:
    return m.is_string("timestamp") & ~m.text("timestamp").rlike(ISO_TIMESTAMP)


def raw_contract(m: Message) -> tuple[Column, Column]:
    """The raw bar event contract."""
    volume = m.number("volume")
    rules = [
        ("symbol_length", m.is_string("symbol") & ~F.length(m.text("symbol")).between(1, 10)),
        ("timestamp_format", _timestamp_rule(m)),
        ("volume_not_whole", m.is_number("volume") & (volume != F.floor(volume))),
        ("volume_negative", m.is_number("volume") & (volume < 0)),
    ]
    required = {
        "symbol": "string",
        "timestamp": "string",
        "open": "number",
        "high": "number",
        "low": "number",
        "close": "number",
        "volume": "number",
    }
    return contract_check(m, required, {}, rules)


def features_contract(m: Message, strict: bool = False) -> tuple[Column, Column]:
    """The feature event contract; lenient mode also allows the keys producers add."""
    required = {"symbol": "string", "timestamp": "string"}
    required.update({k: "number" for k in ["MA_10", "MA_50", "Return", "Lag_1", "Lag_2", "Volatility"]})
    optional = {k: "number" for k in ["close", "SMA_20", "EMA_20", "Volume_Change"]}
    rules = [
        ("timestamp_format", _timestamp_rule(m)),
        ("volatility_negative", m.is_number("Volatility") & (m.number("Volatility") < 0)),
    ]
    return contract_check(m, required, optional, rules, strict)


def alert_contract(m: Message, strict: bool = False) -> tuple[Column, Column]:
    """The drift alert contract; lenient mode also allows a string severity."""
    required = {
        "type": "string",
        "symbol": "string",
        "metric": "string",
        "timestamp": "string",
        "value": "number",
        "z_score": "number",
        "threshold": "number",
    }
    rules = [
        ("timestamp_format", _timestamp_rule(m)),
        ("enum:type", m.is_string("type") & (m.text("type") != "DRIFT_ALERT")),
        ("enum:metric", m.is_string("metric") & ~m.text("metric").isin("price", "return", "volatility")),
        ("threshold_negative", m.is_number("threshold") & (m.number("threshold") < 0)),
    ]
    return contract_check(m, required, {"severity": "string"}, rules, strict)


def check_topic(topics: DataFrame, topic: str, contract, keep: Sequence[str] = ()) -> DataFrame:
    """One (partition, offset, valid, violations) row per message of ``topic``."""
    rows, m = parsed(topics, topic)
    valid, violations = contract(m)
    return rows.select(
        "partition", "offset", *keep, valid.alias("valid"), violations.alias("violations")
    )
