"""Tests for the corpus query CLI."""

import re
from pathlib import Path

from fleetlens.catalog import get_module_queries
from fleetlens.llm import queries
from fleetlens.llm.__main__ import main


def test_cli_writes_full_result_and_prints_preview(
    spark, sample_dir, sample_texts, tmp_path, capsys
):
    main(["document_shards", sample_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/document_shards").count() == len(
        sample_texts
    )
    assert "shard_bytes" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = Path(queries.__file__).with_name("README.md").read_text()
    assert set(get_module_queries(queries)) <= set(
        re.findall(r"^\| `(\w+)`", readme, re.MULTILINE)
    )
