import pytest

from shutterkeep.cli import JOBS, main
from tests.support import make_catalog_row, collect_sorted_rows


def test_runs_job_with_options_and_saves_result(spark, tables, tmp_path, out_dir):
    data_dir = tables(
        photos=[make_catalog_row(1), make_catalog_row(2), make_catalog_row(3)]
    )
    save_path = str(tmp_path / "saved")
    main(["vend_url_batches", data_dir, out_dir, "-o", "size=2", "--save", save_path])
    assert collect_sorted_rows(spark.read.parquet(save_path), "id", "batch_id") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
