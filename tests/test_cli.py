"""The command-line runner resolves jobs and passes parameters."""

import pytest

from commitlens.__main__ import _value, resolve
from commitlens.plans import analysis


def test_resolve_and_values():
    assert resolve("analysis.top_committers") is analysis.top_committers
    assert _value("10") == 10 and _value("UTC") == "UTC"
    with pytest.raises(SystemExit):
        resolve("os.system")
    with pytest.raises(SystemExit):
        resolve("analysis._commits")


def test_main_writes_output(spark, sf0001, tmp_path):
    from commitlens.__main__ import main

    out = str(tmp_path / "top")
    main(["analysis.top_committers", sf0001, "--param", "k=3", "--output", out])
    assert spark.read.parquet(out).count() == 3
