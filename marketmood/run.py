"""Run a job over a folder of landed tables and write its outputs.

    python -m marketmood.run JOB --tables DIR --out DIR

Every job writes its result table as Parquet under ``<out>/<job>``. Jobs whose
result is meant for people or for a downstream store also write that form:
one CSV per company for the article and highlight reports, CSV with a header
for feature tables and extracted posts, JSON per company for the forum
export; the scaler writes its fitted minima and maxima, the forest saves its
model and reports its hold-out accuracy, and the bars ingest merges into a
bars table partitioned by symbol. Each job prints a one-line JSON summary.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketmood import sinks
from marketmood.plans import (classifier, correlation, events, forecasts, models, news, pages, panels, prices, reports,
                              responses, signals, social, streams)
from marketmood.session import build_session

# Every job the library runs, by name: a function of (spark, tables_dir).
JOBS = {
    "ingest_price_bars": prices.ingest_price_bars,
    "price_bar_quality_report": prices.price_bar_quality_report,
    "price_features": prices.price_features,
    "price_wide_panel": prices.price_wide_panel,
    "price_panel_rows": prices.price_panel_rows,
    "point_in_time_features": prices.point_in_time_features,
    "sequence_windows": prices.sequence_windows,
    "approx_return_quantiles": prices.approx_return_quantiles,
    "scan_labeled_news": news.scan_labeled_news,
    "daily_label_sentiment": news.daily_label_sentiment,
    "scan_company_news": news.scan_company_news,
    "first_news_per_symbol_capped": news.first_news_per_symbol_capped,
    "positional_news_dates": news.positional_news_dates,
    "news_exchange_time": news.news_exchange_time,
    "tag_first_mention": news.tag_first_mention,
    "aligned_label_series": correlation.aligned_label_series,
    "aligned_series_summary": correlation.aligned_series_summary,
    "label_price_correlation": correlation.label_price_correlation,
    "lagged_sentiment_correlation": correlation.lagged_sentiment_correlation,
    "rolling_sentiment_correlation": correlation.rolling_sentiment_correlation,
    "label_direction_hit_rate": correlation.label_direction_hit_rate,
    "price_sentiment_features": correlation.price_sentiment_features,
    "split_failed_responses": responses.split_failed_responses,
    "response_outcome_daily": responses.response_outcome_daily,
    "scan_entity_news": responses.scan_entity_news,
    "requested_entity_articles": responses.requested_entity_articles,
    "scan_symbol_news": responses.scan_symbol_news,
    "scan_daily_sentiment": responses.scan_daily_sentiment,
    "daily_sentiment_index": responses.daily_sentiment_index,
    "clean_markup": responses.clean_markup,
    "tag_symbol_news": responses.tag_symbol_news,
    "mean_article_sentiment": responses.mean_article_sentiment,
    "news_highlight_report": responses.news_highlight_report,
    "mean_highlight_sentiment": responses.mean_highlight_sentiment,
    "highlight_daily_sentiment": responses.highlight_daily_sentiment,
    "scan_forum_posts": social.scan_forum_posts,
    "forum_daily_activity": social.forum_daily_activity,
    "forum_recent_top_posts": social.forum_recent_top_posts,
    "forum_sentiment_export": social.forum_sentiment_export,
    "scan_microposts": social.scan_microposts,
    "clean_posts": social.clean_posts,
    "conditional_dedup": social.conditional_dedup,
    "micropost_polarity": social.micropost_polarity,
    "micropost_report": social.micropost_report,
    "sentiment_shares_by_day": social.sentiment_shares_by_day,
    "micropost_samples": social.micropost_samples,
    "search_keywords": social.search_keywords,
    "company_mention_daily": social.company_mention_daily,
    "approx_distinct_authors": social.approx_distinct_authors,
    "approx_top_cashtags": social.approx_top_cashtags,
    "unified_text_corpus": social.unified_text_corpus,
    "search_term_groups": social.search_term_groups,
    "company_forum_archive": social.company_forum_archive,
    "news_event_study": events.news_event_study,
    "sentiment_portfolio_backtest": events.sentiment_portfolio_backtest,
    "author_call_record": panels.author_call_record,
    "public_sentiment_panel": panels.public_sentiment_panel,
    "author_influence_rank": panels.author_influence_rank,
    "market_lexicon": signals.market_lexicon,
    "news_source_scorecard": signals.news_source_scorecard,
    "corpus_sentiment": classifier.corpus_sentiment,
    "scaled_price_features": models.scaled_price_features,
    "train_test_split": models.train_test_split,
    "direction_forest_accuracy": models.direction_forest_accuracy,
    "extract_posts_from_pages": pages.extract_posts_from_pages,
    "score_valence": reports.score_valence,
    "report_static_sentiment": reports.report_static_sentiment,
    "report_sentiment_features": reports.report_sentiment_features,
    "classify_news_summaries": classifier.classify_news_summaries,
    "sentiment_price_correlation": classifier.sentiment_price_correlation,
    "train_news_classifier": classifier.train_news_classifier,
    "sentiment_price_correlation_published": classifier.sentiment_price_correlation_published,
    "sentiment_direction_forest": models.sentiment_direction_forest,
    "forecast_next_close": forecasts.forecast_next_close,
    "forecast_error_report": forecasts.forecast_error_report,
    "stream_price_bar_upsert": streams.stream_price_bar_upsert,
    "stream_price_bar_upsert_restart": streams.stream_price_bar_upsert_restart,
    "stream_entity_news_ingest": streams.stream_entity_news_ingest,
    "stream_micropost_hourly_counts": streams.stream_micropost_hourly_counts,
    "stream_micropost_sentiment": streams.stream_micropost_sentiment,
}


def _table(df, path: str) -> dict:
    df.write.mode("overwrite").parquet(path)
    return {"table": path}


def _bars(spark, tables_dir, out):
    path = os.path.join(out, "bars")
    sinks.merge_bars_table(prices.delivered_bars(spark, tables_dir), path)
    return {"bars_table": path}


def _features_csv(job):
    def publish(spark, tables_dir, out):
        path = os.path.join(out, f"{job.__name__}_csv")
        sinks.write_feature_csv(job(spark, tables_dir), path)
        return {"csv": path}
    return publish


def _articles(spark, tables_dir, out):
    path = os.path.join(out, "articles_by_company")
    sinks.write_article_csv(responses.tag_symbol_news(spark, tables_dir), path)
    return {"csv_by_company": path}


def _highlights(spark, tables_dir, out):
    path = os.path.join(out, "highlights_by_company")
    sinks.write_highlight_csv(responses.news_highlight_report(spark, tables_dir), path)
    means = responses.mean_highlight_sentiment(spark, tables_dir)
    lines = means.select(F.format_string("%s: mean highlight sentiment %.2f over %d scores",
                                         "company", "mean_sentiment", "n_scored").alias("line"))
    return {"csv_by_company": path, "report": [r["line"] for r in lines.orderBy("line").collect()]}


def _forum_json(spark, tables_dir, out):
    path = os.path.join(out, "forum_by_company")
    sinks.write_company_json(social.forum_sentiment_export(spark, tables_dir), path)
    return {"json_by_company": path}


def _forum_archive(spark, tables_dir, out):
    path = os.path.join(out, "forum_archive")
    sinks.write_json_arrays(social.forum_archive(spark, tables_dir), path)
    return {"json_arrays": path}


def _posts_csv(spark, tables_dir, out):
    path = os.path.join(out, "page_posts_csv")
    n = sinks.write_posts_csv(pages.extract_posts_from_pages(spark, tables_dir), path)
    return {"csv": path, "rows_written": n}


def _scaler(spark, tables_dir, out):
    fit_path = os.path.join(out, "scaler_fit")
    sinks.write_table(models.minmax_fit(spark, tables_dir), fit_path)
    return {"fit_table": fit_path, **_table(models.scaled_price_features(spark, tables_dir),
                                            os.path.join(out, "scaled_price_features"))}


def _forest(spark, tables_dir, out):
    model_path = os.path.join(out, "models", "direction_forest")
    _, predictions, accuracy, _ = models.direction_forest(spark, tables_dir, model_dir=model_path)
    return {"model": model_path, "holdout_accuracy": accuracy,
            **_table(predictions, os.path.join(out, "direction_forest_accuracy"))}


def _sentiment_forest(spark, tables_dir, out):
    model_path = os.path.join(out, "models", "sentiment_forest")
    predictions, accuracy, saved = models.sentiment_forest(spark, tables_dir, model_dir=model_path)
    return {"model": saved, "holdout_accuracy": accuracy,
            **_table(predictions, os.path.join(out, "sentiment_direction_forest"))}


def _classifier(spark, tables_dir, out):
    model_path = os.path.join(out, "models", "news_classifier")
    scored, accuracy, _ = classifier.classified_examples(spark, tables_dir, model_dir=model_path)
    return {"model": model_path, "holdout_accuracy": accuracy,
            **_table(scored, os.path.join(out, "train_news_classifier"))}


def _forecasts(spark, tables_dir, out):
    table = _table(forecasts.forecast_next_close(spark, tables_dir), os.path.join(out, "forecast_next_close"))
    errors = forecasts.forecast_errors(spark.read.parquet(table["table"])).orderBy("quarter")
    return {"errors_by_quarter": [r.asDict() for r in errors.collect()], **table}


def _rejects(spark, tables_dir, out):
    path = os.path.join(out, "rejected_responses")
    sinks.write_table(responses.rejected_responses(spark, tables_dir), path)
    counts = sinks.outcome_counts(responses.split_failed_responses(spark, tables_dir))
    return {"rejects": path, "responses_by_outcome": counts, **_table(responses.split_failed_responses(spark, tables_dir),
                                      os.path.join(out, "split_failed_responses"))}


# Output steps beyond the result table, by job.
PUBLISHERS = {
    "ingest_price_bars": _bars,
    "price_features": _features_csv(prices.price_features),
    "price_sentiment_features": _features_csv(correlation.price_sentiment_features),
    "report_sentiment_features": _features_csv(reports.report_sentiment_features),
    "tag_symbol_news": _articles,
    "news_highlight_report": _highlights,
    "forum_sentiment_export": _forum_json,
    "company_forum_archive": _forum_archive,
    "extract_posts_from_pages": _posts_csv,
    "split_failed_responses": _rejects,
    "scaled_price_features": _scaler,
    "direction_forest_accuracy": _forest,
    "sentiment_direction_forest": _sentiment_forest,
    "train_news_classifier": _classifier,
    "forecast_next_close": _forecasts,
}

# Jobs whose publisher already writes the result table.
_WRITES_RESULT = {"ingest_price_bars", "scaled_price_features", "direction_forest_accuracy",
                  "split_failed_responses", "sentiment_direction_forest", "train_news_classifier", "forecast_next_close"}


def run_job(spark: SparkSession, name: str, tables_dir: str, out_dir: str) -> dict:
    """Run one job and write its outputs under ``out_dir``; return a summary."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}")
    summary = {"job": name}
    if name in PUBLISHERS:
        summary.update(PUBLISHERS[name](spark, tables_dir, out_dir))
    if name not in _WRITES_RESULT:
        # A stream keeps its state in a fixed folder, so a stopped run is resumed.
        work = {"work": os.path.join(out_dir, "streams", name)} if name.startswith("stream_") else {}
        summary.update(_table(JOBS[name](spark, tables_dir, **work), os.path.join(out_dir, name)))
    return summary


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketmood.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"marketmood-{args.job}")
    try:
        print(json.dumps(run_job(spark, args.job, args.tables, args.out), default=str))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
