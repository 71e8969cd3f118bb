import pytest

from civiclake.cli import main
from civiclake.jobs import equivalent_sql
from tests.support import collect_tuples, write_table


def test_run_applies_job_options_and_writes_output(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "ranking")
    assert (
        main(
            [
                "run",
                "rank_amendments",
                "--data",
                tiny_dir,
                "--set",
                "top=2",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(output_path), "max(posicao)") == [(2,)]


def test_land_skips_existing_file_name_unless_forced(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    data_dir = str(tmp_path / "data")
    downloads_dir.mkdir()
    command = [
        "land",
        str(downloads_dir),
        "--data",
        data_dir,
        "--source-id",
        "7",
        "--layout",
        "emendas",
    ]
    for text, options in (("first", []), ("second", []), ("third", ["--force"])):
        (downloads_dir / "a b.csv").write_text(text)
        assert main([*command, *options]) == 0
    landed_df = spark.read.parquet(f"{data_dir}/arquivos.parquet")
    assert collect_tuples(landed_df, "id", "nome_arquivo", "string(conteudo)") == [
        (1, "a b.csv", "first"),
        (2, "a b.csv", "third"),
    ]


def test_follow_ingests_feed_into_raw_table(warehouse, tmp_path):
    write_table(tmp_path / "feed" / "first.parquet", "arquivos", [{}, {}])
    assert (
        main(
            [
                "follow",
                "arquivos",
                "--feed",
                str(tmp_path / "feed"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert collect_tuples(warehouse["raw/arquivos"], "id") == [(1,)]


def test_checks_fail_on_errors_only(tiny_dir, make_inputs):
    assert main(["check", "--data", tiny_dir]) == 1
    assert (
        main(
            [
                "check",
                "--data",
                make_inputs(pessoas=[{"nome_completo": "", "genero": "?"}]),
            ]
        )
        == 0
    )


@pytest.mark.parametrize("arguments", [["nothing"]])
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "folder"])
