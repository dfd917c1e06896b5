"""Quality rules: fixed limits on a text's statistics, then robust multivariate outliers.

Everything here is built from column expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import let, words

SYMBOLS = "[#*$%&|<>]"
# Transformed statistics and the smallest standard deviation each may have. Most clean
# texts have no symbol and no repeated line at all; without a floor their spread would be
# zero and the first such character would make a text an outlier.
SCALE_FLOORS = {"word_length": 0.05, "symbol_rate": 0.05, "line_repeats": 0.1, "word_repeats": 0.1}
FEATURES = tuple(SCALE_FLOORS)
# Share of each group that the estimate is fitted to, refitting rounds, and the squared
# distance beyond which a text is rejected (about 1 in 10^9 for normal data in 4 dimensions).
CORE_SHARE = 0.75
ROUNDS = 4
MAX_DISTANCE2 = 48.0
MIN_GROUP = 100
# Groups whose fits share a file.
FIT_ROWS = 100_000
# Groups with too few texts are pooled under this name; values read "=value", a missing one "".
POOLED = "*"


def _repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more.

    Each window becomes one bigint, its hash in the upper bits and its position in the
    lower ones (as many as the text needs), so that a plain sort brings equal windows
    together. Repeated positions, sorted, then cover up to three words each.
    """
    def windows(w: Column) -> Column:
        span = F.greatest(F.ceil(F.log2(F.size(w) + F.lit(1))).cast("int"), F.lit(1))
        size = F.call_function("shiftleft", F.lit(1).cast("long"), span)
        return F.struct(size.alias("size"), F.sort_array(F.slice(F.transform(w, lambda x, i: (
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(-size)).bitwiseOR(i.cast("long"))),
            1, F.size(w) - 2)).alias("keys"))

    def positions(s: Column) -> Column:
        mask, keys = s["size"] - 1, s["keys"]
        same = lambda a, b: a.bitwiseAND(-s["size"]) == b.bitwiseAND(-s["size"])
        return F.sort_array(F.transform(F.filter(keys, lambda k, i: (
            F.coalesce(same(F.get(keys, i - 1), k), F.lit(False))
            | F.coalesce(same(F.get(keys, i + 1), k), F.lit(False)))), lambda k: k.bitwiseAND(mask)))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3)).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(
        let(let(let(tokens, windows), positions), covered))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``stats``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (bigint).

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text. A null
    or empty text has zeros throughout.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spoken = lambda t: F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            let(spoken(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"))
    return docs.withColumn("stats", let(words(text), counts))


def _features(s: Column) -> list[Column]:
    """Rates on a scale where their spread is comparable; root and log tame long tails."""
    n = F.greatest(s["n_words"], F.lit(1)).cast("double")
    return [F.log(F.greatest(s["word_chars"], F.lit(1)) / n), F.sqrt(s["n_symbols"] / n),
            F.sqrt(s["n_dup_lines"] / n), F.sqrt(s["n_repeat_words"] / n)]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and covariance of the features per group, then the lower triangular factor of
    the covariance (columns ``l_i_j``), so distances need no matrix inverse."""
    p = len(FEATURES)
    sums = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
    sums += [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i in range(p) for j in range(i + 1)]
    out = rows.groupBy(*keys).agg(*sums)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            floor = SCALE_FLOORS[FEATURES[i]]
            factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor ** 2) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", factor)
    return out.select(*keys, *[f"m_{i}" for i in range(p)], *[f"l_{i}_{j}" for i in range(p) for j in range(i + 1)])


def _distance2(rows: DataFrame, fitted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``distance2``, the squared Mahalanobis distance to their group's fit."""
    out, parts = rows.join(fitted, keys), []
    for i, feature in enumerate(FEATURES):
        rest = F.col(feature) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
        parts.append(F.col(f"z_{i}") ** 2)
    return out.select(*rows.columns, sum(parts[1:], parts[0]).alias("distance2"))


def robust_distances(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (features and group keys, no null key) with ``distance2`` to a robust centre.

    Minimum covariance determinant by concentration steps: fit mean and covariance to the
    share of a group nearest to the last fit, measure all rows again, and repeat; every
    step lowers the determinant. The first fit is around the medians.

    Each fit has one row per group and is written to few files, so that Spark sees it is the
    smaller side of the join: it goes to every task, and no group's rows are gathered.
    """
    p = len(FEATURES)
    files = rows.select(*keys).distinct().count() // FIT_ROWS + 1
    kept = lambda fit, name: stored(fit.repartition(files), name)
    start = rows.groupBy(*keys).agg(*[F.approx_percentile(f, 0.5).alias(f"m_{i}") for i, f in enumerate(FEATURES)])
    for i, feature in enumerate(FEATURES):
        for j in range(i + 1):
            start = start.withColumn(f"l_{i}_{j}", F.lit(4 * SCALE_FLOORS[feature] if i == j else 0.0))
    fitted = kept(start, "robust-start")
    for _ in range(ROUNDS):
        measured = _distance2(rows, fitted, keys)
        edge = kept(measured.groupBy(*keys).agg(F.approx_percentile("distance2", CORE_SHARE).alias("edge")), "robust-edge")
        core = measured.join(edge, keys).where("distance2 <= edge")
        fitted = kept(_moments(core, keys), "robust-fit")
    return _distance2(rows, fitted, keys)


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", min_group: int = MIN_GROUP) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    distance2, kept): one row per document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated 3-word windows. The rest is judged by its distance from the robust centre of
    its language and source; groups of fewer than ``min_group`` documents are judged by
    language and the smallest languages together. Null languages and sources count as
    values of their own. Texts that are null or empty fail the base rules. Repeated rows stay
    repeated; other columns are ignored.
    """
    named = lambda col: F.coalesce(F.concat(F.lit("="), F.col(col).cast("string")), F.lit(""))
    stat = F.col("stats")
    measured = text_statistics(docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        named(lang_col).alias("lang"), named(source_col).alias("source"))).drop("text")
    failed = (stat["n_words"] < min_words) | (stat["n_repeat_words"] > stat["n_words"] * max_repeated)
    rows = stored(measured.select("id", "lang", "source", "stats.*", failed.alias("base_failed"),
                                  *[f.alias(name) for f, name in zip(_features(stat), FEATURES)]), "statistics")
    judged = rows.where("not base_failed")
    large = lambda *by: judged.groupBy(*by).count().where(F.col("count") >= min_group).select(*by)
    by_source, by_lang = stored(large("lang", "source"), "large-sources"), stored(large("lang"), "large-languages")
    grouped = (rows.join(by_source.withColumn("_s", F.lit(True)), ["lang", "source"], "left")
               .join(by_lang.withColumn("_l", F.lit(True)), "lang", "left")
               .withColumn("group_lang", F.when(F.col("_s") | F.col("_l"), F.col("lang")).otherwise(POOLED))
               .withColumn("group_source", F.when(F.col("_s"), F.col("source")).otherwise(POOLED)))
    grouped = stored(grouped.drop("_s", "_l"), "groups")
    keys = ["group_lang", "group_source"]
    fine = robust_distances(grouped.where("not base_failed"), keys)
    every = fine.unionByName(grouped.where("base_failed").withColumn("distance2", F.lit(None).cast("double")))
    return every.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "distance2",
                        (~F.col("base_failed") & (F.col("distance2") <= MAX_DISTANCE2)).alias("kept"))
