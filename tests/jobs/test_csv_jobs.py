"""End-to-end tests for the CSV-to-CSV batch jobs, invoked through the CLI."""

import base64
import csv
import json
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from termwarp import cli
from termwarp.corpora import NEWS, REVIEWS
from termwarp.plans.staging import get_staging_dir
from termwarp.sources import headed_csv, outputs
from termwarp.sources.headed_csv import scan_csv
from termwarp.sources.inputs import read_corpus, read_stop_words
from tests.plain import series, sets, text
from tests.support import assert_rows_equal, shuffled_bytes, write_table


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def export_table_to_csv(output_dir, dataset, table_name, header):
    rows = [
        [row[column.lower()] for column in header] for row in dataset.rows(table_name)
    ]
    return write_csv(output_dir / f"{table_name}.csv", header, rows)


def read_output(output_dir):
    """Return the header and the records in file order, asserting that all headers match."""
    files = [
        list(csv.reader(f.read_text().splitlines()))
        for f in sorted(output_dir.glob("*.csv"))
    ]
    assert len({tuple(lines[0]) for lines in files}) == 1
    return files[0][0], [record for lines in files for record in lines[1:]]


def to_sorted_string_rows(rows):
    return [
        ["" if value is None else str(value) for value in row] for row in sorted(rows)
    ]


def test_classify_news(command, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "ROWS_PER_FILE", 25)
    train = export_table_to_csv(
        tmp_path, awkward, "news_train", ["Target", "Content", "Id", "Title"]
    )
    test = export_table_to_csv(
        tmp_path, awkward, "news_test", ["Id", "Title", "Content"]
    )
    stop_words = export_table_to_csv(tmp_path, awkward, "stop_words", ["word"])
    output = tmp_path / "out"
    command("classify-news", train, test, output, "--stop-words-path", stop_words)
    news = awkward.news
    assert read_output(output) == (
        ["Id", "Predicted"],
        to_sorted_string_rows(news.predictions.items()),
    )
    assert json.loads((output / "_report.json").read_text()) == {
        "train_documents": len(news.train),
        "test_documents": len(news.test),
        "terms": len(news.fit.terms),
        "skipped_training_rows": len(news.stored) - len(news.train),
    }


def test_classify_sentiment_generates_missing_training_ids(command, awkward, tmp_path):
    train = export_table_to_csv(
        tmp_path, awkward, "reviews_train", ["review", "sentiment"]
    )
    test = export_table_to_csv(tmp_path, awkward, "reviews_test", ["id", "review"])
    command("classify-sentiment", train, test, tmp_path / "out", "--k", 3)
    examples = [(i, *rest) for i, (_, *rest) in enumerate(awkward.reviews.examples)]
    expected = [
        (query_id, sets.vote(sets.nearest(query, examples, 3)))
        for query_id, query in awkward.reviews.queries.items()
    ]
    assert read_output(tmp_path / "out") == (
        ["id", "sentiment"],
        to_sorted_string_rows(expected),
    )


def test_classify_sentiment_reports_answers_from_candidates(command, tmp_path):
    reviews = [("great film", 1)] * 3 + [("dull plot", 0)] * 2
    train = write_csv(tmp_path / "train.csv", ["review", "sentiment"], reviews)
    test = write_csv(
        tmp_path / "test.csv", ["id", "review"], [(7, "Great films!"), (3, "dull")]
    )
    output = tmp_path / "out"
    command(
        "classify-sentiment",
        train,
        test,
        output,
        "--k=3",
        "--min-df=1",
        "--num-perm=64",
    )
    assert read_output(output)[1] == [["3", "0"], ["7", "1"]]
    assert (
        json.loads((output / "_report.json").read_text())["answered_from_candidates"]
        == 1
    )


@pytest.mark.parametrize("job", ["fit-news-model", "fit-news-bayes"])
def test_predict_with_saved_model(command, tmp_path, capsys, job):
    articles = [("Films ", "actors sing", 0), ("Chips ", "phones compute", 1)] * 15
    train = write_csv(tmp_path / "train.csv", ["Title", "Content", "Target"], articles)
    unseen_articles = [(1, "A phone", None), *[(2, None, "Singing actor")] * 2]
    test = write_csv(tmp_path / "test.csv", ["Id", "Title", "Content"], unseen_articles)
    command(job, train, tmp_path / "model", "--min-df=2")
    command("predict", capsys.readouterr().out.strip(), "news", test, tmp_path / "out")
    assert read_output(tmp_path / "out") == (
        ["Id", "Predicted"],
        [["1", "1"], *[["2", "0"]] * 2],
    )


def test_find_motifs_writes_extremes_and_reports_skipped_series(command, tmp_path):
    points = [0, 5, 1, 0, 9, 9, 2, 0, 5, 1]
    rows = [
        (1, json.dumps(points), ""),
        (2, "[1, 2, 3, 4, 5]", "[]"),
        (3, "[1,", "[1]"),
    ]
    pairs = write_csv(tmp_path / "pairs.csv", ["id", "a", "b"], rows)
    command("find-motifs", pairs, tmp_path / "out", "--width=3")
    (anomaly,) = (
        row
        for row in series.find_subsequence_matches(series.standardize(points), 3)
        if row[4]
    )
    header, extremes = read_output(tmp_path / "out" / "extremes")
    assert header == ["id", "kind", "first_point", "match_point", "distance"]
    expected = [(1, "anomaly", *anomaly[:2]), (1, "motif", 1, 8)]
    assert [row[:4] for row in extremes] == to_sorted_string_rows(expected)
    report = json.loads((tmp_path / "out" / "_report.json").read_text())
    assert report == {"profiled_series": 1, "skipped_series": 2}


def test_class_profiles_with_default_stop_words(command, tmp_path):
    articles = [
        ("The film", "films said so", 0),
        ("NA", None, 3),
        ("x", "y", "unknown"),
    ]
    train = write_csv(tmp_path / "train.csv", ["Title", "Content", "Target"], articles)
    command("class-profiles", train, tmp_path / "out", "--separator", " ")
    expected = [(0, "entertainment", "film", 2, 1.0, 1), (3, "health", "NA", 1, 1.0, 1)]
    assert read_output(tmp_path / "out")[1] == to_sorted_string_rows(expected)


def test_score_series_pairs_does_not_overwrite_existing_output(command, tmp_path):
    rows = [
        (2**53 + 1, "[1, 2, 3]", "[2,3,4]", ""),
        (1, "[]", "[1]", ""),
        (2, "[1,", "[1]", "x"),
    ]
    pairs = write_csv(tmp_path / "pairs.csv", ["id", "seq.1", "seq 2", "note"], rows)
    command("score-series-pairs", pairs, tmp_path / "out")
    with pytest.raises(FileExistsError):
        command("score-series-pairs", pairs, tmp_path / "out")
    expected = [(1, "Infinity"), (2, None), (2**53 + 1, 2.0)]
    assert read_output(tmp_path / "out") == (
        ["id", "distance"],
        to_sorted_string_rows(expected),
    )


def test_load_deliveries_quarantines_invalid_records(spark, command, tmp_path):
    deliveries = [(7, "reviews", "review,id\ngood,1\nbad,x\n"), (8, "news", "Id\n1\n")]
    write_table(tmp_path / "files.parquet", "csv_files", deliveries)
    command("load-deliveries", tmp_path / "files.parquet", "reviews", tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/records"), [(7, 1, 1, "good", None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), [(7, 2, "bad_id")]
    )


def test_read_corpus_preserves_special_characters_and_skips_unnamed_columns(
    spark, tmp_path
):
    texts = ['a, "b"', "two\nlines", "ends in \\", '\\"', "NA", "  padded  "]
    rows = [(i, i, review) for i, review in enumerate(texts)]
    path = write_csv(tmp_path / "reviews.csv", ["\ufeffid", "", "review"], rows)
    assert_rows_equal(read_corpus(spark, str(path), REVIEWS), enumerate(texts))


def test_read_corpus_rejects_missing_columns_and_invalid_ids(spark, tmp_path):
    path = write_csv(tmp_path / "one.csv", ["id", "review"], [("12.5", "fine")])
    with pytest.raises(ValueError, match="lacks the columns"):
        read_corpus(spark, str(path), NEWS)
    with pytest.raises(Exception, match="not a 64-bit id: 12.5"):
        read_corpus(spark, str(path), REVIEWS)


@pytest.mark.parametrize("body", ["body", '"two\nlines"'])
@pytest.mark.parametrize(
    "record", ["4,Top,5,3,1", "2,Hello, world,body,1", "3,No body,1"]
)
def test_rejects_record_with_wrong_field_count(spark, tmp_path, body, record):
    (tmp_path / "news.csv").write_text(
        f"Id,Title,Content,Target\n1,Fine,{body},0\n{record}\n"
    )
    with pytest.raises(
        Exception, match=f"news.csv .* the fields of its header: {record}"
    ):
        read_corpus(spark, str(tmp_path), NEWS, labelled=True)


@pytest.mark.parametrize("listed", [headed_csv.LISTED_SPLITS, 0])
def test_read_corpus_uses_per_file_headers_and_assigns_sequential_ids(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(headed_csv, "LISTED_SPLITS", listed)
    small_rows = [
        ("first", "1.0"),
        ("sec\nond", "0.00"),
        ("third", "0.5"),
        ("fourth", ""),
    ]
    large_rows = [(1, f"review {i}") for i in range(500)]
    write_csv(tmp_path / "part 0 [a].csv", ["review", "sentiment"], small_rows)
    write_csv(tmp_path / "part 1.csv", ["Sentiment", "review"], large_rows)
    (tmp_path / "part 2.csv").touch()
    expected = [("first", 1), ("sec\nond", 0), ("third", None), ("fourth", None)]
    expected += [row[::-1] for row in large_rows]
    corpus_df = read_corpus(spark, str(tmp_path), REVIEWS, labelled=True)
    assert_rows_equal(corpus_df, [(i, *row) for i, row in enumerate(expected)])


def test_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    rows = [(7, f'a "quoted", long review number {i}', i % 2) for i in range(2000)]
    path = str(write_csv(tmp_path / "train.csv", ["id", "review", "sentiment"], rows))
    assert [scan.rdd.getNumPartitions() > 8 for scan in scan_csv(session, path)] == [
        True
    ]
    corpus_df = read_corpus(session, path, REVIEWS, labelled=True)
    assert_rows_equal(corpus_df, [(i, *row[1:]) for i, row in enumerate(rows)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_csv_is_split_into_partitions(spark, tmp_path, line_end):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    # Synthetic reviews cover record-like text, stray quotes, and fields spanning several splits.
    rng = random.Random(0)
    fragments = ["\n", "\r\n", "\r", '"', ",", " ", "é", "\n7,plot,1\n", "\\"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)]
    texts[200], texts[400] = (
        "many lines\n" * 700,
        "one line " * 700 + "\nreview,sentiment",
    )
    fields = ['"{}"'.format(review.replace('"', '""')) for review in texts]
    texts[::7] = fields[::7] = [f'a {i}" screen' for i in range(0, 600, 7)]
    records = [
        "",
        "review,sentiment",
        *(f"{field},{i % 2}" for i, field in enumerate(fields)),
    ]
    records.insert(300, "")
    (tmp_path / "train.csv").write_bytes(line_end.join(records).encode())
    assert [
        scan.rdd.getNumPartitions() > 8 for scan in scan_csv(session, str(tmp_path))
    ] == [True]
    corpus_df = read_corpus(session, str(tmp_path), REVIEWS, labelled=True)
    assert_rows_equal(corpus_df, [(i, review, i % 2) for i, review in enumerate(texts)])


def test_multiline_text_is_staged_once_and_not_shuffled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    # Use random characters so that the synthetic reviews are incompressible.
    rng = random.Random(0)
    texts = [base64.encodebytes(rng.randbytes(1500)).decode() for _ in range(1500)]
    path = write_csv(
        tmp_path / "train.csv",
        ["review", "sentiment"],
        [(review, 1) for review in texts],
    )
    staging_dir = Path(urlparse(get_staging_dir(spark)).path)
    existing_dirs = set(staging_dir.iterdir())
    with shuffled_bytes(spark) as shuffle_sizes:
        corpus_df = read_corpus(session, str(path), REVIEWS, labelled=True)
        assert_rows_equal(corpus_df, [(i, review, 1) for i, review in enumerate(texts)])
    staged_files = (
        file
        for new_dir in set(staging_dir.iterdir()) - existing_dirs
        for file in new_dir.glob("part-*")
    )
    assert sum(file.stat().st_size for file in staged_files) < 1.2 * path.stat().st_size
    assert 0 < sum(shuffle_sizes) < 0.03 * path.stat().st_size


def test_rejects_too_many_distinct_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(headed_csv, "MAX_HEADERS", 2)
    for i in range(3):
        write_csv(tmp_path / f"{i}.csv", [i, "a review without a header"], [])
    with pytest.raises(ValueError, match="more than 2 different headers"):
        read_corpus(spark, str(tmp_path), REVIEWS)


def test_rejects_unterminated_quoted_field(spark, tmp_path):
    (tmp_path / "test.csv").write_text('id,review\n1,"cut off\n2,swallowed\n')
    with pytest.raises(ValueError, match="test.csv ends inside a quoted field"):
        read_corpus(spark, str(tmp_path), REVIEWS)


def test_classify_sentiment_accepts_load_deliveries_output(command, tmp_path):
    deliveries = [
        (
            2,
            "reviews",
            "id,review,sentiment\n5,great film,0\n5,dull plot,0.0\n5,so dull,\n",
        ),
        (1, "reviews", "sentiment,review\n1.0,great film\n,just great\n"),
    ]
    write_table(tmp_path / "files.parquet", "csv_files", deliveries)
    loaded_dir = tmp_path / "loaded"
    output = tmp_path / "out"
    command(
        "load-deliveries",
        tmp_path / "files.parquet",
        "reviews",
        loaded_dir,
        "--decimal-labels",
    )
    command(
        "classify-sentiment",
        *[loaded_dir / "records"] * 2,
        output,
        "--k=1",
        "--min-df=1",
    )
    assert sorted(read_output(output)[1]) == [["", "1"]] * 2 + [["5", "0"]] * 2 + [
        ["5", "1"]
    ]
    assert (
        json.loads((output / "_report.json").read_text())["skipped_training_rows"] == 2
    )


def test_default_stop_words_are_english(spark):
    assert {"the", "isn't"} <= read_stop_words(spark) - text.EXTRA_CLOUD_STOP_WORDS


def test_streaming_job_runs_to_completion(command, awkward, tmp_path):
    command("score-pairs-stream", f"{awkward.path}/series_pairs.parquet", tmp_path)
    assert list(tmp_path.glob("scored/batch=0/run=*/*.parquet"))
