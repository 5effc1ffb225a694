import pyarrow.parquet as pq
import pytest

from strainline.llm.cli import main
from tests.comparing import to_sorted_tuples
from tests.llm.building import make_documents_table


def test_writes_report_to_named_subdirectory(spark, inbox, output):
    pq.write_table(
        make_documents_table([(1, "same"), (2, "same"), (3, None)]),
        inbox / "documents.parquet",
    )
    main(["exact-copies", str(inbox), output])
    report_df = spark.read.parquet(f"{output}/exact_copies")
    assert to_sorted_tuples(report_df, "doc_id", "keep_id") == [(1, 2), (2, 2), (3, 3)]


def test_missing_warehouse_error_includes_path(spark, inbox, output, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["source-mix", str(inbox / "absent"), output])
    assert "absent does not exist" in capsys.readouterr().err


def test_does_not_overwrite_unrelated_files(spark, inbox, tmp_path):
    notes_path = tmp_path / "source_mix" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("mine")
    with pytest.raises(SystemExit, match="1"):
        main(["source-mix", str(inbox), str(tmp_path)])
    assert notes_path.read_text() == "mine"
