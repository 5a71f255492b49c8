"""Save news predictions with their neighbor lists, and refresh both incrementally after edits.

Each job returns the path of a snapshot folder containing a nearest-neighbor model, the
``neighbors`` and ``predictions`` tables, and the currently applied ``edits``. That snapshot is
the input to the next refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import NEWS
from termwarp.jobs.models import encode_news
from termwarp.learning.encoder import Encoder
from termwarp.learning.neighbor_model import NeighborModel, save_neighbor_model
from termwarp.operators.edits import edits_to_versions, get_latest_versions
from termwarp.operators.neighbor_lists import (
    build_neighbor_lists,
    update_neighbor_lists,
)
from termwarp.operators.neighbors import DEFAULT_NUM_NEIGHBORS, vote
from termwarp.operators.vocabulary import NEWS_RULE
from termwarp.plans.joins import broadcast_if_small, stage_with_size
from termwarp.plans.staging import checkpoint
from termwarp.sources.inputs import read_corpus
from termwarp.sources.outputs import write_report
from termwarp.sources.store import commit_run, build_manifest
from termwarp.sources.tables import SCHEMAS

_VERSION_COLUMNS = ["id", "edit_id", "edited_at"]


def save_news_predictions(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    min_df: int = NEWS_RULE.min_df,
) -> str:
    """Classify test articles, which must have unique ids, and save a refreshable snapshot."""

    def write(folder: str) -> None:
        encoder, train_df = encode_news(spark, train_path, stop_words_path, min_df)
        save_neighbor_model(folder, encoder, train_df, k=k)
        articles_df = NEWS.documents(read_corpus(spark, test_path, NEWS))
        queries_df = checkpoint(encoder.sets(articles_df).drop("terms"))
        empty_edits_df = spark.createDataFrame(
            [], "id bigint, edit_id bigint, edited_at timestamp"
        )
        _save_snapshot(
            folder,
            build_neighbor_lists(
                queries_df, NeighborModel(spark, folder).examples(), k
            ),
            empty_edits_df,
        )

    input_paths = train_path, test_path, stop_words_path
    manifest = build_manifest(
        spark, "news predictions", input_paths, k=k, min_df=min_df
    )
    return commit_run(spark, output_path, write, manifest)


def refresh_news_predictions(
    spark: SparkSession, saved_folder: str, edits_path: str, output_path: str
) -> str:
    """Incrementally refresh saved predictions from a Parquet table of training article edits.

    The vocabulary is not refitted, and only edited articles are cleaned and compared. Stale or
    already applied edits are ignored.
    """

    def write(folder: str) -> None:
        model = NeighborModel(spark, saved_folder)
        encoder = Encoder.load(spark, saved_folder)
        applied_edits_df = spark.read.parquet(f"{saved_folder}/edits")
        edits_df = edits_to_versions(
            spark.read.schema(SCHEMAS["news_edits"]).parquet(edits_path)
        )
        new_edits_df = edits_df.join(applied_edits_df, "edit_id", "left_anti")
        latest_df = checkpoint(
            get_latest_versions(
                new_edits_df.unionByName(applied_edits_df, allowMissingColumns=True)
            )
        )
        changes_df = latest_df.where(F.col("removed").isNotNull())

        changed_ids = stage_with_size(changes_df.select("id"))
        upserts_df = checkpoint(
            encoder.sets(NEWS.labelled(changes_df.where("NOT removed"))).drop("terms")
        )
        unchanged_df = model.examples().join(
            broadcast_if_small(changed_ids), "id", "left_anti"
        )
        save_neighbor_model(
            folder, encoder, unchanged_df.unionByName(upserts_df), k=model.k
        )

        prev_neighbors_df = spark.read.parquet(f"{saved_folder}/neighbors")
        examples_df = NeighborModel(spark, folder).examples()
        neighbors_df, num_recomputed = update_neighbor_lists(
            prev_neighbors_df, changed_ids.frame, upserts_df, examples_df, model.k
        )
        _save_snapshot(folder, neighbors_df, latest_df.select(_VERSION_COLUMNS))
        write_report(
            spark,
            folder,
            {"changed_articles": changed_ids.rows, "searched_again": num_recomputed},
        )

    manifest = build_manifest(
        spark, "refreshed predictions", [saved_folder, edits_path]
    )
    return commit_run(spark, output_path, write, manifest)


def read_saved_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Read each test article's ``id`` and top-k ``neighbors`` from a saved snapshot."""
    top_k = F.slice("neighbors", 1, NeighborModel(spark, folder).k).alias("neighbors")
    return spark.read.parquet(f"{folder}/neighbors").select("id", top_k)


def _save_snapshot(folder: str, neighbors_df: DataFrame, edits_df: DataFrame) -> None:
    neighbors_df.write.parquet(f"{folder}/neighbors")
    edits_df.write.parquet(f"{folder}/edits")
    vote(read_saved_neighbors(neighbors_df.sparkSession, folder)).write.parquet(
        f"{folder}/predictions"
    )
