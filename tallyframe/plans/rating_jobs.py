"""Rating jobs: totals per title, similarity, block-layout files and prediction.

Inputs: ``rating_lines`` (``item,user,rating``), ``title_lines``
(``item,year,title``), ``rating_blocks`` and ``probe_lines`` (block layout with
``ITEM:`` headers and a ``line_no`` per file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ratings as rt
from ..operators import similarity as sim
from ..operators.relational import top_n
from ..session import ensure_checkpoint_dir, fresh_path
from ..sources import sinks
from .common import table, written_rows

ITEM_HLL_LG_K = 12


def flat_ratings(spark: SparkSession, base_dir: str) -> rt.Parsed:
    return rt.parse_flat_ratings(table(spark, base_dir, "rating_lines"))


def titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.parse_titles(table(spark, base_dir, "title_lines"))


def parse_flat_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ``item,user,rating`` lines; the dropped lines are kept aside, with
    the reason, as a Parquet table in a fresh folder under the shared folder."""
    parsed = flat_ratings(spark, base_dir)
    parsed.rejected.write.mode("errorifexists").parquet(fresh_path(spark, "rating_lines_rejected"))
    return parsed.valid


def parse_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed catalog row per item id."""
    return titles(spark, base_dir)


def unmatched_rating_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of valid rating lines without a usable title, with their line counts."""
    return rt.unmatched_items(flat_ratings(spark, base_dir).valid, titles(spark, base_dir))


def _write_totals(spark: SparkSession, base_dir: str) -> str:
    """First stage: per-title totals as ``title<TAB>total`` (and the unmatched
    report beside them); fails if the folder exists. The ratings are read and
    summed per item once; both outputs come from that small per-item table."""
    ensure_checkpoint_dir(spark)
    per_item = rt.item_sums(flat_ratings(spark, base_dir).valid).checkpoint(eager=True)
    catalog = titles(spark, base_dir)
    path = fresh_path(spark, "rating_totals")
    sinks.sink_key_value_text(rt.totals_from_items(per_item, catalog), f"{path}/totals", "title", "total")
    rt.unmatched_from_items(per_item, catalog).write.mode("errorifexists").parquet(f"{path}/unmatched_items")
    return path


def rating_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of valid ratings per title, written as ``title<TAB>total`` text."""
    path = _write_totals(spark, base_dir)
    return sinks.read_key_value_text(spark, f"{path}/totals", "title", "total", "bigint")


def top_rated_titles(spark: SparkSession, base_dir: str, n: int = 15) -> DataFrame:
    """Two chained stages: totals are written, read back, and the top ``n``
    written as ``total<TAB>title``; returns them in order."""
    path = _write_totals(spark, base_dir)
    totals = sinks.read_key_value_text(spark, f"{path}/totals", "title", "total", "bigint")
    best = top_n(totals, [F.col("total").desc(), F.col("title")], n).select("total", "title")
    sinks.sink_key_value_text(best.coalesce(1), f"{path}/top", "total", "title")
    return best


def approx_item_rater_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct raters per item; sketches merge map-side,
    so a heavily rated item costs one small sketch per partition."""
    valid = flat_ratings(spark, base_dir).valid
    return valid.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", ITEM_HLL_LG_K)).alias("n_raters"))


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return flat_ratings(spark, base_dir).valid


def co_rated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of items rated by one user, with both ratings."""
    r = sim.one_rating_per_pair(_ratings(spark, base_dir))
    return sim.co_rated_pairs(r, "item").select(
        "user_id", F.col("a").alias("item_a"), F.col("b").alias("item_b"), "rating_a", "rating_b")


def center_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (user, item) rating minus the user's mean."""
    r = sim.one_rating_per_pair(_ratings(spark, base_dir))
    return sim.center_ratings(r, "user_id").select("user_id", "item_id", "rating", "centered")


def item_cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sim.cosine_similarity(_ratings(spark, base_dir), "item")


def item_pearson_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sim.pearson_similarity(_ratings(spark, base_dir), "item")


def item_jaccard_similarity(spark: SparkSession, base_dir: str, min_rating: int | None = None) -> DataFrame:
    return sim.jaccard_similarity(_ratings(spark, base_dir), "item", min_rating)


def user_cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sim.cosine_similarity(_ratings(spark, base_dir), "user")


def top_similar_items(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each item's ``n`` most cosine-similar items."""
    return sim.top_neighbours(sim.cosine_similarity(_ratings(spark, base_dir), "item", nearest=n), n)


def training_blocks(spark: SparkSession, base_dir: str) -> rt.Parsed:
    return rt.parse_rating_blocks(table(spark, base_dir, "rating_blocks"))


def rating_blocks_to_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings from block-layout training files; invalid record lines are
    kept aside with their file and line number."""
    parsed = training_blocks(spark, base_dir)
    parsed.rejected.write.mode("errorifexists").parquet(fresh_path(spark, "rating_blocks_rejected"))
    return parsed.valid


def probe_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed probe and qualifying prediction targets."""
    return rt.parse_probe_targets(table(spark, base_dir, "probe_lines")).select(
        "kind", "item_id", "user_id", "rated_on")


def probe_pairs_missing_from_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe pairs with no valid training record."""
    targets = rt.parse_probe_targets(table(spark, base_dir, "probe_lines"))
    return rt.probe_pairs_missing(targets, training_blocks(spark, base_dir).valid)


def _probe_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Probe targets, training without them, and the held-out ratings of the targets.

    The ratings are split once and written as a narrow table, which the model reads many times."""
    ensure_checkpoint_dir(spark)
    targets = (rt.parse_probe_targets(table(spark, base_dir, "probe_lines"))
                 .where(F.col("kind") == "probe").select("item_id", "user_id").distinct()
                 .checkpoint(eager=True))
    rated = training_blocks(spark, base_dir).valid.select("item_id", "user_id", "rating")
    marked = rated.join(targets.withColumn("held_out", F.lit(True)), ["item_id", "user_id"], "left")
    split = written_rows(spark, marked.withColumn("held_out", F.col("held_out").isNotNull()), "probe_split")
    return targets, split.where("not held_out").drop("held_out"), split.where("held_out").drop("held_out")


def probe_rmse_item_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the item-mean baseline on the held-out probe ratings."""
    targets, training, held_out = _probe_split(spark, base_dir)
    return sim.prediction_rmse(sim.item_mean_baseline(training, targets), held_out)


def predict_ratings_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-neighbourhood predictions for the probe pairs, trained without them."""
    targets, training, _ = _probe_split(spark, base_dir)
    return sim.predict_ratings(training, targets)


def probe_rmse_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the item-neighbourhood model on the held-out probe ratings."""
    targets, training, held_out = _probe_split(spark, base_dir)
    return sim.prediction_rmse(sim.predict_ratings(training, targets), held_out)


def qualifying_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions for every qualifying line, in file and line order, from a
    model trained on all valid training blocks."""
    ensure_checkpoint_dir(spark)
    targets = (rt.parse_probe_targets(table(spark, base_dir, "probe_lines"))
                 .where(F.col("kind") == "qualifying").checkpoint(eager=True))
    training = written_rows(spark, training_blocks(spark, base_dir).valid.select("item_id", "user_id", "rating"), "qualifying_training")
    pred = sim.predict_ratings(training, targets.select("item_id", "user_id"))
    return (targets.join(pred, ["item_id", "user_id"], "left")
                   .select("file", "line_no", "item_id", "user_id", "rated_on", "prediction")
                   .orderBy("file", "line_no"))


def title_totals_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating totals and rated titles per release year."""
    return rt.totals_by_year(flat_ratings(spark, base_dir).valid, titles(spark, base_dir))


def recommend_titles_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every user the ``n`` best items not yet rated, found through items like those the user liked."""
    ensure_checkpoint_dir(spark)
    ratings = sim.one_rating_per_pair(_ratings(spark, base_dir)).checkpoint()
    similar = sim.cosine_similarity(ratings, "item", nearest=sim.NEIGHBOURS, decimals=6)
    best = sim.recommend(ratings, similar, n)
    return best.join(titles(spark, base_dir).select("item_id", "title"), "item_id", "left").select(
        "user_id", "rank", "item_id", "title", "score")


def rating_load_audit_job(spark: SparkSession, base_dir: str, on_error: str = "drop") -> DataFrame:
    """How many lines of every rating, title and probe file load, and how many are lost and why.

    Every rejected line is kept with its source and file in a fresh folder under the shared
    folder. ``on_error='fail'`` raises an error that shows an unreadable line."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    checked = {"rating_lines": rt.check_flat_ratings, "title_lines": rt.check_titles,
               "rating_blocks": rt.check_rating_blocks, "probe_lines": rt.check_probe_targets}
    path = fresh_path(spark, "rating_load_audit")
    rt.load_audit({name: check(table(spark, base_dir, name)) for name, check in checked.items()}).write.parquet(path)
    audit = spark.read.parquet(path)
    if on_error == "fail":
        unread = audit.where(F.col("reason").isin(rt.BAD_FIELD, rt.NO_HEADER)).first()
        if unread is not None:
            raise ValueError(f"unreadable line in {unread['file']} ({unread['reason']}): {unread['line']}")
    return rt.audit_counts(audit)


def monthly_title_chart_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most rated titles of every month, with their place in the month before; the number of ratings
    whose item has no title is kept per item in a fresh folder under the shared folder."""
    ensure_checkpoint_dir(spark)
    rated = training_blocks(spark, base_dir).valid.checkpoint()
    catalog = titles(spark, base_dir)
    rt.unmatched_items(rated, catalog).write.mode("errorifexists").parquet(fresh_path(spark, "monthly_chart_unmatched"))
    return rt.monthly_chart(rated, catalog, n)
