"""Rule-based text quality with thresholds that adapt to each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: The measured ratios: a count, what it is counted in, and how much a single case adds to it where most texts
#: have none. A run of words that stands twice in a text covers two windows.
RATIOS = {
    "word_length": ("word_chars", "n_words", 0),
    "symbols": ("n_symbols", "word_chars", 1),
    "capitals": ("n_upper", "word_chars", 1),
    "dup_lines": ("n_dup_lines", "n_words", 1),
    "repeats": ("n_repeat_words", "n_words", 2 * WINDOW),
}


def _covered(starts: Column) -> Column:
    """How many places the runs of ``WINDOW`` places beginning at the ascending ``starts`` cover."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda seen, s: F.struct(
            (s + WINDOW).alias("end"), (seen["total"] + s + WINDOW - F.greatest(seen["end"], s)).alias("total")
        ),
        lambda seen: seen["total"],
    )


def text_measures(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts over each whole text, next to the columns named in ``keep``; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_upper`` (upper-case letters),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    five-word runs that the text holds twice or more). Everything stays within the row, without a
    shuffle. Runs are compared by 64-bit hashes; most texts repeat none, which a hash set shows, and
    only the others sort their runs.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    out = docs.select(
        *keep,
        F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, "\\p{Lu}+", ""))).cast("long").alias("n_upper"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    out = out.withColumn("_runs", F.when(F.size("_words") >= WINDOW, runs))
    numbered = F.array_sort(F.transform("_runs", lambda v, i: F.struct(v.alias("run"), i.alias("at"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), numbered))
    same = lambda x, k: F.coalesce(F.get("_sorted", k)["run"] == x["run"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
    return out.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_upper",
        "n_dup_lines",
        F.coalesce(_covered(starts), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _ratio(name: str, cases: int = 0) -> Column:
    """The logarithm of a ratio, with so many cases added; null for a ratio of zero or a text without words."""
    part, whole, case = RATIOS[name]
    more = cases * case
    return F.log(F.try_divide(F.col(part) + more, F.col(whole) + more))


def adaptive_limits(measures: DataFrame, keys: tuple[str, str], spreads: float = 6.0, own_rows: int = 20) -> DataFrame:
    """The highest accepted logarithm of each ratio per group, and the lowest word length:
    ``(*keys, low_word_length, high_*)``.

    Most texts have no symbols or repeats at all. Their ratios count as one such case in a text of their length,
    which is as much as they can tell, so that these ratios have a spread too. Each group's ratios are summed up
    in quantile sketches, which merge, so a very large group is pre-aggregated in every task. Rows with equal
    measures count once, so that many copies of one text do not set the limits for all others. A limit lies
    ``spreads`` times the distance from the median to the quartile on its side away from the median.

    Small groups lean on larger ones: a group's quartiles are mixed with those of all groups with its first key,
    such as the language, and these with the whole table's. ``own_rows`` rows count half, and the weight grows
    smoothly with the rows.
    """
    first, second = keys
    counts = dict.fromkeys(c for part, whole, _ in RATIOS.values() for c in (part, whole))
    rows = measures.where("n_words > 0").select(first, second, *counts).distinct()
    sketches = [F.kll_sketch_agg_double(_ratio(name, 1)).alias(name) for name in RATIOS]
    own = rows.groupBy(first, second).agg(F.count("*").alias("n"), *sketches)
    merged = lambda level: [F.sum("n").alias(f"{level}n"), *(F.kll_merge_agg_double(r).alias(level + r) for r in RATIOS)]
    wide = own.groupBy(F.col(first).alias("_first")).agg(*merged("wide_"))
    every = own.join(wide, F.col(first).eqNullSafe(F.col("_first"))).join(F.broadcast(own.agg(*merged("all_"))))

    def quartile(name: str, share: float) -> Column:
        mixed = F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(share))
        for level in ("wide_", ""):
            weight = F.col(f"{level}n") / (F.col(f"{level}n") + own_rows)
            mixed += weight * (F.kll_sketch_get_quantile_double(level + name, F.lit(share)) - mixed)
        return mixed

    limits = []
    for name in RATIOS:
        lower, middle, upper = (quartile(name, q) for q in (0.25, 0.5, 0.75))
        if name == "word_length":
            limits.append((middle - spreads * (middle - lower)).alias(f"low_{name}"))
        limits.append((middle + spreads * (upper - middle)).alias(f"high_{name}"))
    return every.select(first, second, *limits)


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, str] = ("lang", "source")
) -> DataFrame:
    """Measure every text and decide whether to keep it; one row per input row.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated five-word runs.
    ``kept``: not so, and every ratio lies within the limits of the row's language and source. Null keys
    form groups of their own. Null and repeated ids are like any others, and repeated rows each count.
    """
    named = docs.select(
        F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"), *[F.col(f"`{k}`").alias(f"_{n}") for n, k in enumerate(keys)]
    )
    measures = saved(text_measures(named, "_text", ("_id", "_0", "_1")), "measures")
    limits = adaptive_limits(measures, ("_0", "_1")).withColumnsRenamed({"_0": "_k0", "_1": "_k1"})
    joined = measures.join(limits, F.col("_0").eqNullSafe(F.col("_k0")) & F.col("_1").eqNullSafe(F.col("_k1")), "left")
    within = _ratio("word_length") >= F.col("low_word_length")
    for name in RATIOS:
        within = within & (F.coalesce(_ratio(name), F.lit(float("-inf"))) <= F.col(f"high_{name}"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return joined.select(
        F.col("_id").alias(id_col),
        *[c for c in measures.columns if not c.startswith("_")],
        base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(within, F.lit(False))).alias("kept"),
    )
