"""Benchmark decontamination: find benchmark passages in training texts and take them out.

Benchmark items are normalised to words and cut into windows. The set of window hashes
travels with the tasks; each position of a document is hashed and looked up, and a hit is
confirmed on the words themselves. All of this is one pass of column expressions over the
documents, without a shuffle. A benchmark with more windows than `SET_WINDOWS` is not sent
to the tasks: its windows are joined with those of the documents instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spanlens.storage import stage

#: Words of a window; an item with fewer words is one shorter window.
WINDOW_WORDS = 13
#: Most windows that are sent to the tasks as a set (about 100 bytes each).
SET_WINDOWS = 100_000
#: A document is contaminated when hits make up this share of its words (1 / 20).
CONTAMINATED_ONE_IN = 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: str | Column) -> Column:
    """Lower-cased (A-Z) runs of digits, letters and characters beyond ASCII; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, f"[{_SEPARATORS}]+"), "")


def benchmark_windows(benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per distinct window: `passage` (its words), `size` and the `items` that hold it."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), normalised_words(F.col(text)).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    return (
        words.withColumn("start", F.explode(starts))
        .select("item", "size", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("passage"))
        .groupBy("passage", "size")
        .agg(F.collect_set("item").alias("items"))
    )


def _starts(size: int) -> str:
    """SQL for where windows of a size can start in the column `words`."""
    return f"if(size(words) >= {size}, sequence(1, size(words) - {size} + 1), cast(array() AS array<int>))"


def _hits_by_set(windows: DataFrame) -> Column:
    """Positions whose window is in the set, as an array over the column `words`."""
    rows = windows.select("size", "passage", F.xxhash64(F.split("passage", " ")).alias("hash")).collect()
    none = F.array().cast("array<struct<start:int,size:int,passage:string>>")
    sizes = sorted({r["size"] for r in rows})
    return F.concat(none, *[_hits_of_size(size, [r for r in rows if r["size"] == size]) for size in sizes])


def _hits_of_size(size: int, windows: list[Row]) -> Column:
    """The set as SQL text; normalised words hold no quote or backslash."""

    def among(values: set[str]) -> str:
        return "IN (" + ", ".join(f"'{v}'" for v in sorted(values)) + ")"

    # Three single words rule out most positions before a whole window is hashed.
    tests = [
        f"get(words, i - 1 + {at}) {among({r['passage'].split(' ')[at] for r in windows})}"
        for at in sorted({0, size // 2, size - 1})
    ]
    tests.append(f"xxhash64(slice(words, i, {size})) IN ({', '.join(str(r['hash']) + 'L' for r in windows)})")
    likely = f"filter({_starts(size)}, i -> {' AND '.join(tests)})"
    found = f"struct(i AS start, {size} AS size, array_join(slice(words, i, {size}), ' ') AS passage)"
    confirmed = among({r["passage"] for r in windows})
    return F.expr(f"filter(transform({likely}, i -> {found}), hit -> hit.passage {confirmed})")


def _passages(size: int) -> Column:
    return F.expr(f"transform({_starts(size)}, i -> array_join(slice(words, i, {size}), ' '))")


def _hits_by_join(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """The same hits through a join, for benchmarks too large to send to the tasks."""
    # The rows travel as one column, so that none of their names can clash with those of the join.
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() != "hits"]).alias("own")
    rows = stage(rows.select(F.monotonically_increasing_id().alias("at"), own), "decontamination")
    texts = rows.select("at", F.col("own.words").alias("words"))
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    none = F.array().cast("array<struct<start:int,size:int,passage:string>>")
    found = None
    for size in sizes:
        part = texts.select("at", F.posexplode(_passages(size)).alias("start", "passage"))
        part = part.select("at", (F.col("start") + 1).alias("start"), F.lit(size).alias("size"), "passage")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("own.*", none.alias("hits"))
    hits = found.join(windows.select("passage", "size"), ["passage", "size"], "left_semi").groupBy("at")
    hits = hits.agg(F.collect_list(F.struct("start", "size", "passage")).alias("found"))
    return rows.join(hits, "at", "left").select("own.*", F.coalesce("found", none).alias("hits"))


def _worked_out(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer may copy a plain column into every expression that uses it, also into
    those that run once per word; it doesn't do so with what a generator returns.
    """
    return rows.drop(name).select("*", F.explode(F.array(value)).alias(name))


def find_passages(docs: DataFrame, windows: DataFrame, text: str = "text", set_windows: int = SET_WINDOWS) -> DataFrame:
    """Add what `benchmark_windows` occur in each document.

    New columns: `words`, `hits` (start from 1, size and passage of every occurrence),
    `n_words`, `n_hit` (words inside any occurrence) and `contaminated`. Rows stay one for
    one, also with null or repeated keys; a null or empty text has no words and no hits.
    Columns of `docs` under these names are replaced.
    """
    rows = _worked_out(docs, "words", normalised_words(F.col(text)))
    if windows.count() <= set_windows:
        rows = _worked_out(rows, "hits", _hits_by_set(windows))
    else:
        rows = _hits_by_join(rows, windows)

    def cover(seen: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"]
        fresh = F.greatest(F.lit(0), end - F.greatest(hit["start"], seen["end"]))
        return F.struct(F.greatest(end, seen["end"]).alias("end"), (seen["n"] + fresh).alias("n"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    n_hit = F.aggregate(F.array_sort("hits"), start, cover, lambda seen: seen["n"].cast("long"))
    rows = rows.withColumns({"n_words": F.size("words").cast("long"), "n_hit": n_hit})
    share = (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))
    return rows.withColumn("contaminated", share)


def items_found(found: DataFrame, windows: DataFrame, row: str) -> DataFrame:
    """Benchmark items with a hit, per value of the unique column `row`: `items`, sorted as text."""
    hits = found.select(row, F.explode("hits.passage").alias("passage")).distinct()
    items = hits.join(windows.select("passage", F.explode("items").alias("item")), "passage")
    return items.groupBy(row).agg(F.array_sort(F.collect_set("item")).alias("items"))


def without_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Documents of `find_passages` after cleaning, with their original columns.

    Contaminated documents go. Others lose the words of their hits, each with the
    separators that follow it, and are unchanged when they have none.
    """
    word, other = f"[^{_SEPARATORS}]+", f"[{_SEPARATORS}]*"
    parts = F.regexp_extract_all(F.col(text), F.lit(f"(?:^{other})?{word}{other}"), F.lit(0))
    kept = F.filter(
        parts,
        lambda part, i: ~F.exists("hits", lambda h: (h["start"] <= i + 1) & (i + 1 < h["start"] + h["size"])),
    )
    cleaned = F.when(F.size("hits") > 0, F.array_join(kept, "")).otherwise(F.col(text))
    added = ("words", "hits", "n_words", "n_hit", "contaminated")
    return found.where(~F.col("contaminated")).withColumn(text, cleaned).drop(*added)
