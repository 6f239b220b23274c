"""Detect benchmark questions in a corpus, including variants with different numbers, names or units.

Texts are converted to templates with a typed placeholder in each such slot, and their token windows (n-grams) are
joined by hash. A match requires consistent slot bindings: if the question mentions Tom twice, the document must
use the same name in both positions. Name detection relies on capitalisation, so each text is also matched without
templating, which finds verbatim copies regardless of case. Everything runs in Spark SQL.

The corpus is scanned once and semi-joined against the benchmark's distinct hashes. Only the few matching windows
are then joined to the benchmark items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from reelpulse.llm.tasks import store
from reelpulse.scaling.joins import skew_join, unique_column_name

_NUMBER, _NAME, _UNIT = "#number", "#name", "#unit"

# English number words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()

# Units of length, mass, volume, time, speed, currency and proportion. Treated as slots only after a number.
_UNITS = """mm cm m km ft foot feet inch inches yard mile millimeter centimeter meter kilometer millimetre centimetre
    metre kilometre mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre gallon cup pint second minute
    hour day week month year mph kph dollar cent euro yen rupee usd eur percent degree""".split()

# Common sentence starters, excluded from name detection despite being capitalised.
_SENTENCE_STARTERS = """The An This That These Those There It He She They We You His Her Their What Which Who When Where Why How
    If In On At Of For From To With By After Before And But Or So Then Each Every Is Are Was Were Do Does Did Can Find
    Calculate Compute Solve Let Suppose Given""".split()

_WORD = rf"\d++(?:(?:[.,]\d++)++|(?=(?i:(?:{'|'.join(_UNITS)})s?)\b))|[\p{{L}}\p{{M}}\p{{N}}]++"
_NUMBER_SLOT = rf" (?:\d[\d.,]*+|{'|'.join(_NUMBER_WORDS)})(?= )"
_NAME_SLOT = rf" (?=\p{{Lu}})(?!(?:{'|'.join([*_SENTENCE_STARTERS, *map(str.title, _NUMBER_WORDS)])}) )\p{{Lu}}\p{{Ll}}[^ ]*+"
_UNIT_SLOT = rf"{_NUMBER} (?:{'|'.join(_UNITS)})s?(?= )"

# Upper bound on the size of one entry in Spark's broadcast hash table.
_BYTES_PER_HASH = 96


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window_words`` words must cover ``min_words`` or ``min_share`` of the item's words,
    whichever is fewer. An item shorter than a window forms a single window; items below ``min_item_words`` are
    too short to identify and never match. At least ``min_consistency`` of a match's slots must be conflict-free.

    The remaining settings only affect performance. The benchmark hashes are broadcast if they fit in
    ``max_broadcast_bytes`` and shuffled otherwise. A window that occurs more than ``stock_count`` times in the
    benchmark is treated as boilerplate.
    """

    window_words: int = 8
    min_words: int = 13
    min_share: float = 0.8
    min_item_words: int = 4
    min_consistency: float = 0.75
    max_broadcast_bytes: int = 256 << 20
    stock_count: int = 16

    def is_enough(self, n_matched_words: Column, item_length: Column) -> Column:
        return n_matched_words >= least(
            lit(self.min_words), self.min_share * item_length
        )


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document contains the benchmark item.

    ``coverage`` is the fraction of the item's words that matched. ``reparameterised`` is true if some words matched
    only with different slot values. Matching ignores case, punctuation and whitespace.

    Null or empty text on either side never matches. Rows with the same ID, including null, are treated as one
    document or item, so duplicates do not affect the result. Other columns are ignored.
    """
    index = benchmark_index(benchmark_df, config)
    hits_df = join_item_windows(
        store(
            find_matching_windows(docs_df, index, config, doc_id, text),
            "benchmark-sightings",
        ),
        index,
    )

    consistent_df = _aggregate_alignments(hits_df).filter(
        _binding_consistency(col("bindings")) >= config.min_consistency
    )
    grouped_by_position = consistent_df.select(
        "*", explode("places").alias("place")
    ).groupBy("doc", "item", "place")
    matches_df = (
        grouped_by_position.agg(bool_and("templated").alias("only_templated"))
        .groupBy("doc", "item")
        .agg(
            count("*").alias("found"),
            bool_or("only_templated").alias("reparameterised"),
        )
        .filter(config.is_enough(col("found"), col("item.length")))
    )
    return matches_df.groupBy(
        col("doc.id").alias(doc_id), col("item.id").alias("item_id")
    ).agg(
        F.max(col("found") / col("item.length")).alias("coverage"),
        bool_and("reparameterised").alias("reparameterised"),
    )


def benchmark_index(
    benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Build and materialize an index of the windows of each ``item``.

    An item's boilerplate windows are marked ``deferred`` if they cannot meet the match threshold on their own.
    """
    windows_df = store(_item_windows(benchmark_df, config), "benchmark-windows")
    boilerplate_df = (
        windows_df.groupBy("window").count().filter(col("count") > config.stock_count)
    )
    counts_df = skew_join(windows_df, boilerplate_df, ["window"], "left")
    is_boilerplate = col("count").isNotNull()
    positions_df = (
        counts_df.filter(is_boilerplate)
        .select("item", explode(_item_positions()))
        .distinct()
    )
    item_flags_df = positions_df.groupBy("item").agg(
        (~config.is_enough(count("*"), col("item.length"))).alias("too_few")
    )
    flagged_df = counts_df.join(item_flags_df, "item", "left").withColumn(
        "deferred", is_boilerplate & col("too_few")
    )
    return store(flagged_df.drop("count", "too_few"), "benchmark-index")


def find_matching_windows(
    docs_df: DataFrame,
    index: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc``, ``window``, ``place`` and ``words`` for each document window found in the index.

    Each occurrence yields one row, regardless of how many items contain the window.
    """
    hashes_df = index.select("window", "width").distinct()
    counts_by_width = dict(hashes_df.groupBy("width").count().collect())
    windows_df = _hash_windows(
        docs_df.select(doc_id, text).toDF("id", "text"),
        explode(lit(sorted(counts_by_width) or [1])),
    )
    # Wrap the ID in a struct so that later joins are null-safe.
    probe_df = windows_df.select(
        struct("id").alias("doc"),
        "window",
        "place",
        _slice_window("words").alias("words"),
    )
    if sum(counts_by_width.values()) * _BYTES_PER_HASH <= config.max_broadcast_bytes:
        return probe_df.join(broadcast(hashes_df), "window", "left_semi")
    return skew_join(probe_df, hashes_df, ["window"], "left_semi")


def join_item_windows(seen: DataFrame, index: DataFrame) -> DataFrame:
    """Join the output of ``find_matching_windows`` to the item windows for every candidate document-item pair.

    Boilerplate such as "which of the following" would produce a Cartesian product of the documents and items that
    contain it. Deferred windows are therefore joined only for pairs that already share a non-deferred window.
    """
    direct_hits_df = skew_join(seen, index.filter(~col("deferred")), ["window"])
    deferred_df = skew_join(
        direct_hits_df.select("doc", "item").distinct(),
        index.filter("deferred"),
        ["item"],
    )
    return direct_hits_df.unionByName(skew_join(seen, deferred_df, ["doc", "window"]))


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and maximum ``coverage``.

    Edge cases are handled as in ``find_benchmark_matches``, but each row is evaluated on its own text, even if
    it shares an ID with other rows.
    """
    keyed_df = docs_df.select(
        _row_key(doc_id, text).alias("key"), col(text).alias("text")
    )
    matches = find_benchmark_matches(keyed_df, benchmark_df, config, "key").groupBy(
        "key"
    )
    matches = matches.agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return skew_join(keyed_df, matches, ["key"], "left").select(
        col("key.id").alias(doc_id),
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``contamination_report`` would flag, preserving all columns."""
    key_col = unique_column_name("_key", docs_df)
    keyed_df = docs_df.withColumn(key_col, _row_key(doc_id, text))
    # Materialize the contaminated keys so their size is known, which avoids shuffling the corpus when there are few.
    contaminated_df = store(
        find_benchmark_matches(keyed_df, benchmark_df, config, key_col, text)
        .select(key_col)
        .distinct(),
        "contaminated",
    )
    return skew_join(keyed_df, contaminated_df, [key_col], "left_anti").drop(key_col)


def _row_key(doc_id: str, text: str) -> Column:
    return struct(col(doc_id).alias("id"), xxhash64(text).alias("variant"))


def _item_windows(benchmark_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Extract each item's windows, excluding those that are mostly placeholders and would match any tabular text."""
    items_df = benchmark_df.select(col("item_id").alias("id"), "text").distinct()
    windows_df = _hash_windows(items_df, least(size("words"), lit(config.window_words)))
    windows_df = windows_df.filter(size("words") >= config.min_item_words)
    return windows_df.select(
        "window",
        "width",
        "templated",
        struct("id", size("words").alias("length")).alias("item"),
        col("place").alias("item_place"),
        _slice_window("words").alias("item_words"),
        transform(
            _slice_window("tokens"), lambda token: when(token.startswith("#"), token)
        ).alias("slots"),
    ).filter(3 * size(array_compact("slots")) <= 2 * col("width"))


def _hash_windows(texts_df: DataFrame, width: Column) -> DataFrame:
    """Hash every sliding window of ``width`` tokens in both the literal and templated form of each text."""
    spaced_text = concat(
        lit(" "), array_join(regexp_extract_all("text", lit(_WORD), 0), " "), lit(" ")
    )
    template = lower(regexp_replace("spaced", _NAME_SLOT, f" {_NAME}"))
    template = regexp_replace(template, _NUMBER_SLOT, f" {_NUMBER}")
    template = regexp_replace(template, _UNIT_SLOT, f"{_NUMBER} {_UNIT}")
    words, template = (split(trim(form), " ") for form in (lower("spaced"), template))
    # Use outer explodes: for an inner explode, Spark infers a filter that would tokenize each text again.
    positions_df = (
        texts_df.select("id", spaced_text.alias("spaced"))
        .select("id", words.alias("words"), template.alias("template"))
        .withColumn("width", width)
        .select(
            "id",
            "words",
            "width",
            posexplode_outer(array("words", "template")).alias("reading", "tokens"),
        )
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .filter(col("place") + col("width") <= size("tokens"))
    )
    window_hash = xxhash64("reading", _slice_window("tokens"))
    return positions_df.withColumns(
        {"window": window_hash, "templated": col("reading") == 1}
    )


def _slice_window(name: str) -> Column:
    return F.slice(name, col("place") + 1, "width")


def _item_positions() -> Column:
    return sequence("item_place", col("item_place") + col("width") - 1)


def _aggregate_alignments(hits_df: DataFrame) -> DataFrame:
    """Group the windows that align an item at the same document offset. Group size is bounded by item length."""
    positions = _item_positions()
    aligned_tokens = arrays_zip(
        positions.alias("place"),
        col("slots").alias("slot"),
        col("item_words").alias("was"),
        col("words").alias("now"),
    )
    bindings = F.filter(aligned_tokens, lambda binding: binding.slot.isNotNull())
    return hits_df.groupBy(
        "doc", "item", "templated", (col("place") - col("item_place")).alias("offset")
    ).agg(
        array_distinct(flatten(collect_set(positions))).alias("places"),
        array_distinct(flatten(collect_set(bindings))).alias("bindings"),
    )


def _binding_consistency(bindings: Column) -> Column:
    """Return the fraction of slot bindings that have no conflict.

    Bindings of the same slot type conflict if one value maps to two different values, or two names map to one name.
    """

    def has_conflict(left: Column, right: Column) -> Column:
        is_one_to_many = (left.was == right.was) & (left.now != right.now)
        is_many_to_one = (
            (left.slot == _NAME) & (left.was != right.was) & (left.now == right.now)
        )
        return (left.slot == right.slot) & (is_one_to_many | is_many_to_one)

    conflicts = F.filter(
        bindings, lambda left: exists(bindings, lambda right: has_conflict(left, right))
    )
    return 1 - size(conflicts) / greatest(size(bindings), lit(1))
