"""Fingerprint texts by closed syncmers, with built-in column functions only.

A text is a row of symbols: a word of a script that writes spaces between words, or else a
single character. A k-mer (run of ``K`` symbols) is a closed syncmer if the least hash among
its inner runs of ``S`` symbols lies at its first or last place. That depends on the k-mer
alone, so equal passages give equal anchors wherever they stand. A fingerprint keeps the
least hashes of a text's syncmers; two fingerprints estimate how alike the sets are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import documents

K = 5
S = 2
SKETCH = 96
HEX_DIGITS = 12

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
SYMBOL = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|\S"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def syncmers(text: Column, k: int = K, s: int = S) -> Column:
    """Closed syncmers of ``text`` as ``array<struct<at int, hash bigint>>``, in text order.

    ``at`` is the 0-based symbol where the k-mer starts. A text shorter than ``k`` symbols is
    its own only k-mer; null and empty texts have none. Letter case makes no difference.
    """
    inner = range(1, k - s)
    run = lambda symbols, at, size: F.xxhash64(*[F.get(symbols, at + j) for j in range(size)])

    def chosen(symbols: Column) -> Column:
        n = F.size(symbols)

        def closed(hashes: Column) -> Column:
            edge = lambda at: F.least(F.get(hashes, at), F.get(hashes, at + (k - s)))
            return F.filter(F.sequence(F.lit(0), n - k), lambda at: _at_most(edge(at), [F.get(hashes, at + j) for j in inner]))

        hashes = F.transform(F.sequence(F.lit(0), n - s), lambda at: run(symbols, at, s))
        found = F.transform(_let(hashes, closed), lambda at: F.struct(at.alias("at"), run(symbols, at, k).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(symbols).alias("hash")))
        return F.when(n >= k, found).when(F.length(text) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return _let(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SYMBOL), F.lit(0)), chosen)


def _at_most(value: Column, others: list[Column]) -> Column:
    return value <= (F.least(*others) if len(others) > 1 else others[0])


def fingerprint(text: Column, k: int = K, s: int = S, sketch: int = SKETCH) -> Column:
    """The least ``sketch`` distinct syncmer hashes as one string of hex digits; empty for an empty text."""
    bits = 64 - 4 * HEX_DIGITS
    hashes = F.transform(syncmers(text, k, s), lambda x: F.shiftrightunsigned(x["hash"], bits))
    least = F.slice(F.array_sort(F.array_distinct(hashes)), 1, sketch)
    return F.array_join(F.transform(least, lambda h: F.lpad(F.lower(F.hex(h)), HEX_DIGITS, "0")), "")


def likeness(one: Column, other: Column, sketch: int = SKETCH) -> Column:
    """Estimated Jaccard likeness of two texts from their fingerprints, 0 to 1.

    Of the least ``sketch`` hashes of both together, the share that both hold. Two empty
    fingerprints are alike (1), an empty and a filled one are not (0).
    """
    parts = lambda mark: F.regexp_extract_all(mark, F.lit(f"(.{{{HEX_DIGITS}}})"), F.lit(1))
    compared = lambda a, b: _let(F.slice(F.array_sort(F.array_union(a, b)), 1, sketch), lambda both:
                                 F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))
    return F.when(one == other, 1.0).otherwise(
        _let(parts(one), lambda a: _let(parts(other), lambda b: compared(a, b))))


def with_next(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the next row in descending ``key`` order; after the last comes the first.

    ``columns`` maps new names to existing ones. The keys are cut into ranges at keys that
    occur. A row at a cut also visits the range above it, whose last row it follows, so each
    range is ordered by a task of its own. Rows with equal keys follow one another.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.select(key).repartitionByRange(parts, key).groupBy(F.spark_partition_id()).agg(F.max(key))
    cuts = sorted(r[1] for r in ranges.collect() if r[1] is not None)
    tops = F.array(*[F.lit(c).cast("long") for c in cuts])
    home = F.size(F.filter(tops, lambda top: top < F.col(key)))
    above = F.when(F.col(key) == cuts[-1], 0).when(F.get(tops, home) == F.col(key), home + 1) if cuts else F.lit(None)
    stays = F.array(F.struct(F.lit(False).alias("visits"), home.alias("range")),
                    F.struct(F.lit(True).alias("visits"), above.cast("int").alias("range")))
    order = Window.partitionBy("stay.range").orderBy("stay.visits", F.col(key).desc())
    return (rows.select("*", F.explode(stays).alias("stay")).where("stay.range is not null")
            .select("*", *[F.lead(old).over(order).alias(new) for new, old in columns.items()])
            .where("not stay.visits").drop("stay"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text before and after its last third gives way to another text's start.

    The other text is that of the next document in descending ``doc_id`` order. Null texts
    count as empty; other columns are ignored; an empty table gives an empty result.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("fingerprint", fingerprint(F.col("text")))
    both = with_next(own, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    moved = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - moved),
                      F.substring("next_text", F.lit(1), moved))
    return (both.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syncmer fingerprints of all documents, and how well they find an edited copy."""
    return edited_fingerprints(documents(spark, data_dir, "doc_id", "text"))
