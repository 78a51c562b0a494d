"""Quality rules whose limits follow the data of each language and source.

Every document gets counts (words, their characters, symbols, repeated lines, words in
repeated passages). Two fixed rules reject what is too short or mostly repetition. The other
limits adapt: a quantile sketch of each rate is kept per language and source, the sketches
are merged into one per language for sources with few documents, and a document fails when
a rate lies far above the lower half of its own group. Clean documents thus stay, whatever is
usual in their language, and a group without outliers loses nothing. The spread is taken between the
lower quartile and the median, which junk in up to half of a group leaves among the clean rates, and
no source's limit exceeds that of its language, so a source full of junk doesn't set its own.

Only sketches and one row of limits per group are shuffled, so a source with a third of all
documents costs no more than others.

Defined results: a null or empty text has no words and fails; a null language or source is
a group of its own; repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

SPACE = r"[\\x20\\x09-\\x0D]"
WORD = r"[^\\x20\\x09-\\x0D]"
#: Rates judged by adaptive limits, with the least distance from the median that counts.
RATES = {"symbol_rate": 0.1, "duplicate_line_rate": 0.5, "repeat_rate": 0.4, "word_length": 3.0}
#: Documents a language and source needs for limits of its own.
ENOUGH = 200
#: Distances from lower quartile to median, above the median, from which a rate is an outlier.
FENCE = 9.0


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each whole text."""
    hashes = F.expr(f"transform(filter(split(text, '{SPACE}+'), w -> w <> ''), w -> xxhash64(w))")
    windows = F.expr("transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)), (h, i) -> xxhash64(h, hashes[i + 1], hashes[i + 2]))")
    # Equal windows lie side by side once sorted; the array holds the places of those found twice or more.
    ordered = F.expr("if(size(array_distinct(windows)) = size(windows), null, array_sort(transform(windows, (w, i) -> struct(w, i))))")
    places = F.expr("array_sort(transform(filter(ordered, (x, k) -> get(ordered, k - 1).w <=> x.w or get(ordered, k + 1).w <=> x.w), x -> x.i))")
    covered = F.expr("coalesce(aggregate(transform(places, (p, k) -> bigint(coalesce(least(get(places, k + 1) - p, 3), 3))), 0L, (a, x) -> a + x), 0L)")
    lines = F.expr(f"filter(split(text, '\\n'), l -> l rlike '{WORD}')")
    return (docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "lang", "source", hashes.alias("hashes"), lines.alias("lines"),
                    F.expr(f"bigint(char_length(text) - regexp_count(text, '{SPACE}'))").alias("word_chars"),
                    F.expr("bigint(regexp_count(text, '[#*$%&|<>]'))").alias("n_symbols"))
            .withColumn("n_lines", F.expr("bigint(size(lines))"))
            .withColumn("n_dup_lines", F.expr("n_lines - size(array_distinct(lines))")).drop("lines")
            .withColumn("windows", windows).withColumn("n_words", F.expr("bigint(size(hashes))")).drop("hashes")
            .withColumn("ordered", ordered).drop("windows").withColumn("places", places).drop("ordered")
            .withColumn("n_repeat_words", covered).drop("places"))


def judge(docs: DataFrame) -> DataFrame:
    """Measure ``docs`` and add ``base_failed``, the rates, and ``kept``: whether all rules accept the document."""
    rated = materialize(measure(docs), "quality-counts").selectExpr(
        "*", "n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed",
        "n_symbols / greatest(n_words, 1L) as symbol_rate", "n_dup_lines / greatest(n_lines, 1L) as duplicate_line_rate",
        "n_repeat_words / greatest(n_words, 1L) as repeat_rate", "word_chars / greatest(n_words, 1L) as word_length")
    sketches = (rated.where("not base_failed").groupBy("lang", "source")
                .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES]))
    sketches = materialize(sketches, "quality-sketches")
    by_language = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(rate).alias(f"all_{rate}") for rate in RATES])

    def fence(sketch: str, slack: float) -> str:
        low, middle = (f"kll_sketch_get_quantile_double({sketch}, double({q}))" for q in (0.25, 0.5))
        return f"{middle} + greatest({FENCE} * ({middle} - {low}), {slack})"

    def limit(rate: str, slack: float) -> str:
        of_language = fence(f"all_{rate}", slack)
        return f"if(n >= {ENOUGH}, least({fence(rate, slack)}, {of_language}), {of_language}) as max_{rate}"

    limits = (sketches.alias("s").join(by_language.alias("l"), F.expr("s.lang <=> l.lang"))
              .selectExpr("s.lang as of_lang", "s.source as of_source", *[limit(rate, slack) for rate, slack in RATES.items()]))
    inside = " and ".join(f"{rate} <= max_{rate}" for rate in RATES)
    return (rated.join(limits, F.expr("lang <=> of_lang and source <=> of_source"), "left")
            .withColumn("kept", F.expr(f"not base_failed and coalesce({inside}, true)")).drop("of_lang", "of_source"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the fixed and adaptive rules."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
