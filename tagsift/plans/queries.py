"""Named jobs over a folder of article tables.

Each function takes a SparkSession and the folder holding ``articles``,
``article_changes`` and ``stop_words`` (Parquet), runs one job over the
whole tables, and returns its result as a DataFrame. Jobs that write
tables write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators import (
    analysis,
    approx,
    audit,
    languages,
    movement,
    pairs,
    suggesters,
    tags,
)
from tagsift.operators.articles import (
    parsed_tags,
    prepare_articles,
    spread,
    tagged_rows,
    term_counts,
    tokenize_articles,
    with_cleaned,
)
from tagsift.operators.ranking import rank_by_count, rank_by_tfidf
from tagsift.operators.scoring import (
    TagScores,
    doc_tfidf,
    score_stats,
    score_tags,
    tag_word_terms,
    vocabulary_table,
)
from tagsift.operators.tag_repair import repair_tags
from tagsift.operators.tag_rules import tag_rules
from tagsift.sources.csv import COUNT_RANKING_SCHEMA, read_report_table, write_csv
from tagsift.sources.tables import read_article_changes, read_articles, read_stop_words, read_world_articles
from tagsift.sources.workspace import checkpointed, fresh_path, work_path

log = logging.getLogger(__name__)

SLICE_TAG = "remote work"
SUBSET_ROWS = 5000


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_articles(read_articles(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TagScores]:
    prepared = _prepared(spark, data_dir)
    return prepared, score_tags(prepared, read_stop_words(spark, data_dir))


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.rank_both(scores.stats)


def _distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_distribution(tagged_rows(_prepared(spark, data_dir)))


# Articles, tags and text ---------------------------------------------------


def table_shape_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_shape(read_articles(spark, data_dir))


def prepare_articles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir)


def parse_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_tags(read_articles(spark, data_dir))
    return parsed.select(
        "article_id", F.col("tags").alias("raw"), F.col("parsed").alias("tags"), "status"
    )


def tag_literal_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.tag_literal_audit(read_articles(spark, data_dir))


def ingest_articles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw row; write accepted and quarantined rows as tables."""
    classified = checkpointed(audit.ingest(read_articles(spark, data_dir)))
    accepted = classified.where("accepted").select(
        "article_id", "text", F.col("parsed").alias("tags")
    )
    rejected = classified.where(~F.col("accepted")).select(
        "article_id", "title", "text", "url", "authors", "tags", "published", "fetched_at", "reason"
    )
    accepted.write.mode("overwrite").parquet(work_path(spark, "ingest", "accepted"))
    rejected.write.mode("overwrite").parquet(work_path(spark, "ingest", "quarantine"))
    return classified.select("article_id", F.col("parsed").alias("tags"), "accepted", "reason")


def tagged_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_rows(_prepared(spark, data_dir))


def clean_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_cleaned(_prepared(spark, data_dir)).select("article_id", "cleaned")


def tokenize_articles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_articles(_prepared(spark, data_dir), read_stop_words(spark, data_dir))


def term_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(_prepared(spark, data_dir), read_stop_words(spark, data_dir))


def first_articles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.first_rows(read_articles(spark, data_dir), "article_id", SUBSET_ROWS)


def subset_articles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full table's shape and write its first 5,000 rows as CSV."""
    articles = read_articles(spark, data_dir)
    shape = audit.table_shape(articles).first()
    log.warning("articles: %d rows, %d columns", shape.row_count, shape.column_count)
    subset = checkpointed(audit.first_rows(articles, "article_id", SUBSET_ROWS))
    write_csv(subset, work_path(spark, "subsets", "first_articles"))
    return subset


def duplicate_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_texts(read_articles(spark, data_dir))


def tags_per_article_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tags_per_article_histogram(_prepared(spark, data_dir))


# Tags ----------------------------------------------------------------------


def unify_tag_spellings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags in one agreed spelling each; writes the table of spellings."""
    prepared = _prepared(spark, data_dir)
    path = fresh_path(spark, "tags", "spellings")
    tags.tag_spellings(tagged_rows(prepared)).write.parquet(path)
    return tags.unify_tags(prepared, spark.read.parquet(path))


def rising_words_per_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_articles(read_articles(spark, data_dir), keep=["published"])
    return movement.rising_words(prepared, read_stop_words(spark, data_dir))


def tag_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir)


def frequent_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.frequent_tags(_distribution(spark, data_dir))


def top5_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_tags(_distribution(spark, data_dir), 5)


def top10_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_tags(_distribution(spark, data_dir), 10)


def tag_case_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_case_variants(tagged_rows(_prepared(spark, data_dir)))


def tag_trend_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged rows per lower-cased tag and publication month, with the change on the month before."""
    prepared = prepare_articles(read_articles(spark, data_dir), keep=["published"])
    return tags.tag_trend_by_month(prepared)


def author_tag_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged rows per author and lower-cased tag, with each author's share of the tag."""
    prepared = prepare_articles(read_articles(spark, data_dir), keep=["authors"])
    return tags.author_tag_profile(prepared)


def tag_cooccurrence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.tag_cooccurrence(_prepared(spark, data_dir))


def tag_cooccurrence_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    co = pairs.tag_cooccurrence(prepared)
    return pairs.tag_components(tagged_rows(prepared), co)


# Scores --------------------------------------------------------------------


def vocabulary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return vocabulary_table(scores)


def tag_word_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return scores.tag_word_stats


def inverse_doc_freq_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return scores.inverse_doc_freq


def doc_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, scores = _scores(spark, data_dir)
    return doc_tfidf(prepared, read_stop_words(spark, data_dir), scores)


def tag_word_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return scores.tag_word_tfidf


def word_count_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return rank_by_count(scores.stats)


def word_count_top3_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return rank_by_count(scores.stats, 3)


def word_count_top10_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return rank_by_count(scores.stats, 10)


def word_tfidf_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return rank_by_tfidf(scores.tag_word_tfidf)


def word_tfidf_top3_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return rank_by_tfidf(scores.tag_word_tfidf, 3)


def word_tfidf_top10_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return rank_by_tfidf(scores.tag_word_tfidf, 10)


def tag_vocabulary_size_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.tag_vocabulary_size(scores.tag_rows, scores.stats)


def top_doc_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, scores = _scores(spark, data_dir)
    return analysis.top_doc_words(doc_tfidf(prepared, read_stop_words(spark, data_dir), scores))


# Reports -------------------------------------------------------------------


def ranking_changes_after_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 words that enter, leave or change place once the change feed is applied."""
    articles, feed = read_articles(spark, data_dir), read_article_changes(spark, data_dir)
    states = movement.stats_around_changes(articles, feed, read_stop_words(spark, data_dir))
    return movement.ranking_changes(*[analysis.rank_both(score_stats(stats).stats) for stats in states])


def report_csv_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full count ranking as CSV and read it back with its schema."""
    _, scores = _scores(spark, data_dir)
    path = fresh_path(spark, "reports", "round_trip")
    write_csv(rank_by_count(scores.stats), path)
    return read_report_table(spark, path, COUNT_RANKING_SCHEMA)


def corpus_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of stage sizes: rows kept at each step and the scored vocabulary."""
    articles = read_articles(spark, data_dir)
    prepared, scores = _scores(spark, data_dir)
    tagged = tagged_rows(prepared).agg(
        F.count(F.lit(1)).alias("tagged_rows"),
        (F.countDistinct("tag") + F.max(F.col("tag").isNull().cast("int"))).alias("tags"),
        (F.countDistinct("tag_folded") + F.max(F.col("tag_folded").isNull().cast("int"))).alias(
            "folded_tags"
        ),
    ).first()
    ranked = analysis.rank_both(scores.stats).agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.count("tfidf_rank").alias("tfidf_rows"),
        F.count(F.when(F.col("word") == "", True)).alias("empty_word_rows"),
    ).first()
    values = {
        "article_rows": articles.count(),
        "kept_rows": prepared.count(),
        "tagged_rows": tagged.tagged_rows,
        "tags": tagged.tags or 0,
        "folded_tags": tagged.folded_tags or 0,
        "vocabulary_words": scores.vocabulary.count(),
        "count_rows": ranked.count_rows,
        "tfidf_rows": ranked.tfidf_rows,
        "empty_word_rows": ranked.empty_word_rows,
    }
    return spark.range(1).select(*[F.lit(v).cast("bigint").alias(k) for k, v in values.items()])


# Analyses ------------------------------------------------------------------


def _tops(spark: SparkSession, data_dir: str):
    _, scores = _scores(spark, data_dir)
    return scores, _distribution(spark, data_dir)


def top5_tags_word_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dist = _tops(spark, data_dir)
    return tags.restrict_to_tags(rank_by_count(scores.stats, 3), tags.top_tags(dist, 5))


def top5_tags_word_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dist = _tops(spark, data_dir)
    return tags.restrict_to_tags(rank_by_tfidf(scores.tag_word_tfidf, 3), tags.top_tags(dist, 5))


def word_tag_count_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dist = _tops(spark, data_dir)
    return analysis.word_tag_matrix(
        rank_by_count(scores.stats, 3), tags.top_tags(dist, 10), "total_count", F.lit(0).cast("bigint")
    )


def word_tag_tfidf_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dist = _tops(spark, data_dir)
    return analysis.word_tag_matrix(
        rank_by_tfidf(scores.tag_word_tfidf, 3),
        tags.top_tags(dist, 10),
        "total_tfidf",
        F.lit(0.0).cast("double"),
    )


def word_count_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.word_weights(rank_by_count(scores.stats, 10), "total_count")


def word_tfidf_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.word_weights(rank_by_tfidf(scores.tag_word_tfidf, 10), "total_tfidf")


def count_vs_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.count_vs_tfidf(_ranked(spark, data_dir))


def standout_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.standout_words(analysis.count_vs_tfidf(_ranked(spark, data_dir)))


def compare_rankings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.compare_rankings(
        rank_by_count(scores.stats, 10), rank_by_tfidf(scores.tag_word_tfidf, 10)
    )


def shared_top_words_by_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.shared_top_words(rank_by_count(scores.stats, 3))


def shared_top_words_by_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return analysis.shared_top_words(rank_by_tfidf(scores.tag_word_tfidf, 3))


def count_tfidf_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.count_tfidf_correlation(analysis.count_vs_tfidf(_ranked(spark, data_dir)))


def tag_word_lift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored word of every tag, ranked by smoothed lift over its corpus share."""
    _, scores = _scores(spark, data_dir)
    return analysis.tag_word_lift(scores.stats)


def tag_slice_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.tag_slice(_ranked(spark, data_dir), SLICE_TAG)


def tag_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return pairs.tag_similarity(scores.tag_word_tfidf)


def top_word_overlap_between_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dist = _tops(spark, data_dir)
    return analysis.top_word_overlap(
        tags.top_tags(dist, 10),
        rank_by_count(scores.stats, 10),
        rank_by_tfidf(scores.tag_word_tfidf, 10),
    )


# Approximate summaries -----------------------------------------------------


def approx_distinct_words_per_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = tag_word_terms(_prepared(spark, data_dir), read_stop_words(spark, data_dir))
    return approx.approx_distinct_words(terms)


def approx_top_words_by_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = tag_word_terms(_prepared(spark, data_dir), read_stop_words(spark, data_dir), marker=False)
    return approx.heavy_hitters(terms)


def approx_score_quantiles_per_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = _scores(spark, data_dir)
    return approx.score_quantiles(scores.tag_word_tfidf)


# Models --------------------------------------------------------------------


def tag_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of tags that mostly come with a further tag."""
    return tag_rules(tags.article_tag_sets(_prepared(spark, data_dir)))


def repair_misspelt_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typing errors in tags with their corrections; every article's corrected tags are written."""
    tables = {"articles": read_articles(spark, data_dir), "world_articles": read_world_articles(spark, data_dir)}
    errors, corrected = repair_tags(tables)
    corrected.write.parquet(fresh_path(spark, "repaired_tags"))
    return errors


def _recommender_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on exactly these articles and stop words is kept."""

    def content(table: DataFrame, *columns: str) -> str:
        # Remainders keep the sum of any table's hashes within a long.
        found = table.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*columns), F.lit(2**31 - 1)))).first()
        return f"{found[0]}-{found[1] or 0}"

    articles = content(read_articles(spark, data_dir), "article_id", "text", "tags")
    return work_path(spark, "models", f"tag_weights-{articles}-{content(read_stop_words(spark, data_dir), 'word')}")


def compare_tag_suggesters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well top words by count and by TF-IDF suggest the tags of held-out articles; overall rates are logged."""
    compared = checkpointed(suggesters.compare_suggesters(read_articles(spark, data_dir), read_stop_words(spark, data_dir)))
    for row in suggesters.overall_rates(compared).collect():
        log.warning("suggestions by %s: precision %.4f, recall %.4f", row.ranking, row.precision or 0.0, row.recall or 0.0)
    return compared


def score_articles_by_language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both word rankings of every tag within each language, all letters kept."""
    prepared = prepare_articles(read_world_articles(spark, data_dir), keep=["lang"])
    return languages.score_by_language(prepared, read_stop_words(spark, data_dir))


def label_article_language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that each article's text suggests; the model and its held-out accuracy are written."""
    articles = read_world_articles(spark, data_dir).where(F.col("text").isNotNull())
    articles = spread(articles.select("article_id", "text", languages.declared_language(F.col("lang")).alias("declared")))
    model = languages.fit_languages(articles.where(~languages.held_out(F.col("article_id"))))
    path = fresh_path(spark, "models", "article_language")
    if model is not None:
        model.write().save(path)
    labelled = checkpointed(languages.label_languages(model, articles))
    languages.language_accuracy(labelled).write.parquet(f"{path}-accuracy")
    for row in spark.read.parquet(f"{path}-accuracy").orderBy("declared").collect():
        log.warning("language %s: %.4f of %d held-out articles", row.declared, row.share, row.articles)
    return labelled
