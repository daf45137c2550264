import re
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows
from tillwright.cli import get_all_queries, main, build_parser
from tillwright.schemas import ZIPS

README = (Path(__file__).parent.parent / "README.md").read_text()


def test_passes_options_to_query_and_saves_result(spark, corner_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "search_buyers_all",
            corner_dir,
            "--words",
            "zoe",
            "young",
            "--save",
            output_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(1, "Atlas", 2)]


def test_prints_result_without_save_option(spark, corner_dir, capsys):
    main(["prices_as_of", corner_dir, "--when", "2020-01-01"])
    assert capsys.readouterr().out.count("no_change") == 4


def test_accepts_warehouse_as_input_directory(spark, corner, tmp_path):
    with corner.next_version() as txn:
        txn.replace(ZIPS, txn.read(ZIPS).filter("city = 'Madison'"))
    main(["customer_directory", corner.root, "--save", str(tmp_path / "result")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "last_name"
    ) == [("Moss",), ("Young",)]


def test_now_option_defaults_to_none_and_parses_dates():
    assert build_parser().parse_args(["append_price_history", "inbox"]).now is None
    assert (
        build_parser()
        .parse_args(["append_price_history", "inbox", "--now", "2025-03-01"])
        .now.month
        == 3
    )


def test_readme_commands_parse():
    commands = re.findall(r"^python -m tillwright (\w.*)$", README, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(command.split())


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    for text in (capsys.readouterr().out, README):
        assert set(get_all_queries()) <= set(re.findall(r"\w+", text))
