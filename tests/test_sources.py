import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col

from datalathe.operators.reshape import get_latest_records
from datalathe.runtime import collect_at_most
from datalathe.sources import commits, readers, writers
from datalathe.sources.table import Table
from datalathe.sources.vectors import VectorCollection
from tests.helpers import rows, values


def test_csv_round_trip_preserves_quotes_spaces_and_nulls(spark, frame, tmp_path):
    records = [(1, 'Isles, "Outer"'), (2, " padded "), (3, None)]
    output_dir = writers.write_csv(
        frame("id int, name string", records), str(tmp_path), ["id"]
    )
    assert rows(readers.read_csv(spark, output_dir, "id int, name string")) == records


def test_csv_round_trip_preserves_quoted_line_breaks(spark, frame, tmp_path):
    records = list(
        enumerate(
            ["a\nb", "\r\n\r\n", "lone\rreturn", "end\r", '\\"\n,\\', "\n# note\n\n"]
        )
    )
    output_dir = writers.write_csv(frame("id int, name string", records), str(tmp_path))
    assert (
        rows(
            readers.read_csv(spark, output_dir, "id int, name string", multi_line=True)
        )
        == records
    )
    (tmp_path / "documents.csv").write_bytes(b'doc_id,text\r\n1,"a\nb"\r\n2,c\r\n')
    assert rows(readers.read_table(spark, str(tmp_path), "documents")) == [
        (1, "a\nb"),
        (2, "c"),
    ]


def test_csv_readers_handle_mixed_line_endings_and_column_orders(spark, tmp_path):
    texts = ["a\nb", "c\r\nd", "end\r", "\r\n", "plain"]
    quoted = [text if text.isalpha() else f'"{text}"' for text in texts]
    for file_id, (name, newline) in enumerate(
        {"unix.csv": "\n", "dos 50%+.csv": "\r\n", "more.csv": "\n"}.items()
    ):
        (tmp_path / name).write_bytes(
            newline.join(
                ["id,text", *(f"{file_id},{text}" for text in quoted), ""]
            ).encode()
        )
    (tmp_path / "turned.csv").write_bytes(
        "\r\n".join(["text,id", *(f"{text},3" for text in quoted)]).encode()
    )
    (tmp_path / "empty.csv").touch()
    for read in (readers.read_csv, readers.read_csv_leniently):
        actual = read(
            spark, str(tmp_path), "id int, text string", multi_line=True
        ).select("id", "text")
        assert rows(actual) == sorted(
            (file_id, text) for file_id in range(4) for text in texts
        )


def test_csv_readers_read_all_paths_and_raise_on_missing_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("Y,x\n4,3\n")
    paths = [str(tmp_path / name) for name in ("absent.csv", "a.csv", "b.csv")]
    for read in (readers.read_csv, readers.read_csv_leniently):
        assert rows(read(spark, paths[1:], "x int, y int").select("x", "y")) == [
            (1, 2),
            (3, 4),
        ]
        with pytest.raises(FileNotFoundError, match="missing: .*absent.csv$"):
            read(spark, paths, "x int, y int")


def test_csv_columns_are_resolved_by_trimmed_header(spark, tmp_path):
    (tmp_path / "labels.csv").write_text(" Toxic ,extra,DOC_ID\n1,x,7\n,y,8\n")
    assert rows(readers.read_table(spark, str(tmp_path), "labels")) == [
        (7, 1),
        (8, None),
    ]
    with pytest.raises(ValueError, match="lacks the columns text"):
        readers.read_csv(spark, str(tmp_path / "labels.csv"), "text string")
    with pytest.raises(FileNotFoundError, match="None of these inputs"):
        readers.read_table(spark, str(tmp_path), "documents")


def test_reads_json_lines_and_plain_text(spark, tmp_path):
    (tmp_path / "documents.jsonl").write_text('{"doc_id": 4, "text": "four"}\n')
    (tmp_path / "corpus_lines.txt").mkdir()
    (tmp_path / "corpus_lines.txt" / "b").write_text("third and longest line\n")
    (tmp_path / "corpus_lines.txt" / "a").write_text("first\nsecond\n")
    assert rows(
        readers.read_corpus(spark, str(tmp_path / "documents.jsonl"), "doc_id", "text")
    ) == [(4, "four")]
    lines = rows(readers.read_table(spark, str(tmp_path), "corpus_lines"))
    assert lines == [(1, "first"), (2, "second"), (3, "third and longest line")]


def test_read_tensors_raises_on_shape_mismatch(spark, frame, tmp_path):
    output_dir = writers.write_parquet(
        frame("pixels array<int>", [[1, 2, 3, 4]]), str(tmp_path)
    )
    assert values(readers.read_tensors(spark, output_dir, (2, 2))) == [[1, 2, 3, 4]]
    with pytest.raises(Exception, match="does not have the shape"):
        readers.read_tensors(spark, output_dir, (3, 3)).collect()


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    def write_then_interrupt(output_dir):
        spark.range(9).write.parquet(output_dir)
        raise KeyboardInterrupt

    writers.write_parquet(spark.range(2), str(tmp_path))
    with pytest.raises(KeyboardInterrupt):
        commits.commit(spark, str(tmp_path), write_then_interrupt)
    assert writers.read_published(spark, str(tmp_path)).count() == 2
    writers.write_parquet(spark.range(3), str(tmp_path))
    assert writers.read_published(spark, str(tmp_path)).count() == 3


def test_list_commits_returns_commits_after_given_number(spark, tmp_path):
    commit_numbers = [1, 8, 9, 10, 19, 99, 100, 1099, 20_000_000]
    for number in commit_numbers:
        commits.commit(spark, str(tmp_path), lambda output_dir: None, after=number - 1)
    for after in (0, 11, *commit_numbers):
        actual = commits.list_commits(spark, str(tmp_path), after)
        assert [commit.number for commit in actual] == [
            number for number in commit_numbers if number > after
        ]


def test_open_table_discovers_new_commits_incrementally(
    spark, frame, tmp_path, monkeypatch
):
    reader, writer = (Table(spark, str(tmp_path), "id int") for _ in range(2))
    writer.append(frame("id int", [1]))
    assert reader.exists()
    writer.append(frame("id int", [2]), tag="later")
    listings = []
    original_matching_paths = commits.matching_paths
    monkeypatch.setattr(
        commits,
        "matching_paths",
        lambda *args: listings.append(original_matching_paths(*args)) or listings[-1],
    )
    assert reader.has_commit("later") and rows(reader.read()) == [(1,), (2,)]
    assert [len(markers) for markers in listings] == [1, 0]


def test_model_round_trip_preserves_labels_and_metadata(spark, frame, tmp_path):
    fitted = StringIndexer(inputCol="x", outputCol="code").fit(
        frame("x string", ["a", "b", "b"])
    )
    writers.save_model(spark, fitted, str(tmp_path), {"best_round": 12})
    model, metadata = writers.load_model(spark, str(tmp_path))
    assert (model.labels, metadata) == (["b", "a"], {"best_round": 12})


def test_append_writes_only_changed_rows_and_latest_version_takes_precedence(
    spark, frame, tmp_path
):
    schema = "x string, id int"
    table = Table(spark, str(tmp_path), schema, col("id") % 2)
    table.append(frame(schema, [("old", 1), ("old", 2), ("old", 3)]))
    snapshot_df = table.read()
    table.append(frame(schema, [(None, 1), ("new", 5)]), tag="fix")
    assert rows(get_latest_records(table.versions(), ["id"])) == [
        (None, 1),
        ("new", 5),
        ("old", 2),
        ("old", 3),
    ]
    assert rows(
        get_latest_records(table.versions(), ["id"], frame("id int", [1, 2, 2, 9]))
    ) == [(None, 1), ("old", 2)]
    assert (
        sorted(values(table.read_commit("fix"), "id")) == [1, 5]
        and snapshot_df.count() == 3
    )
    assert table.partitions() == ["0", "1"] and rows(table.read(["0"])) == [("old", 2)]


def test_vector_collection_skips_existing_ids_and_rejects_dimension_mismatch(
    spark, frame, tmp_path
):
    schema = "doc long, chunk_no int, chunk_text string, embedding array<float>"
    collection = VectorCollection(spark, str(tmp_path), "doc", 2)
    with pytest.raises(FileNotFoundError, match="no vector collection"):
        collection.read_vectors()
    collection.add_vectors(frame(schema, [(1, 0, "kept", [1.0, 0.0])]))
    collection.add_vectors(
        frame(schema, [(1, 0, "skipped", [0.0, 1.0]), (2, 0, "kept", [1.0, 0.0])]),
        load_no=2,
    )
    wrong_dim_df = frame(schema, [(3, 0, "long", [1.0, 0.0, 0.0])])
    with pytest.raises(Exception, match="only vectors of 2"):
        collection.add_vectors(wrong_dim_df)
    with pytest.raises(ValueError, match="holds vectors of 2"):
        VectorCollection(spark, str(tmp_path), "doc", 3).add_vectors(wrong_dim_df)
    assert rows(collection.read_vectors().drop("embedding")) == [
        (1, 0, "kept", 1),
        (2, 0, "kept", 2),
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
