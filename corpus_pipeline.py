"""From raw documents to packed training sequences: filter, deduplicate, mix and pack."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from termwarp.llm.frames import written
from termwarp.llm.near_duplicates import drop_near_duplicates
from termwarp.llm.packing import pack_documents
from termwarp.llm.quality import filter_by_quality
from termwarp.llm.queries import fit_balanced_mixture, with_checksums
from termwarp.session import build_session
from termwarp.sources.files import require_path_absent
from termwarp.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling against those labelled as high quality.

    Rows with null or blank text or a null id are always dropped. If there are no labels, all
    other rows are kept.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using five-word shingles and a similarity threshold of 0.8.

    Each cluster keeps a single row, the one with the smallest id. Blank texts never match other
    documents, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, size: float | None = None
) -> DataFrame:
    """Downsample overrepresented sources and languages, without replacement.

    Keeps as much data as the mixture weights allow, unless ``size`` sets the fraction of tokens
    to keep. A null source is treated as its own source and a null language as unlabelled. Rows
    with a null id are dropped.
    """
    return fit_balanced_mixture(docs, size, max_rate=1.0).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens.

    Null or empty text yields only the end token. Long documents are split into multiple chunks.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, size: float | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage.

    Every stage except the last preserves its input columns, regardless of their names. The first
    stage drops rows without a ``doc_id`` or text, and the second drops duplicate rows. Long texts
    are not truncated, ties are broken by the smaller id, and empty input produces empty output.
    ``size`` is passed to :func:`mix_sources`.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"size": size} if stage is mix_sources else {}
        docs = written(stage(spark, docs, sf_dir, **options))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--size", type=float, help="the share of the clean tokens to keep"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    require_path_absent(spark, args.output)
    run(spark, args.tables, args.size).write.parquet(args.output)


if __name__ == "__main__":
    main()
