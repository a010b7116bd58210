"""Loading CSV exports with broken records; all texts are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from replenish.schemas import schema_of
from replenish.sources.csv import load_csv

SCHEMA = schema_of("id STRING, pieces INT, price DECIMAL(18,2)")
GOOD = {'"a",1,2.50': ("a", 1, Decimal("2.50")), '"b, c",2,': ("b, c", 2, None), ",,": (None, None, None), "ü,-3,0.05": ("ü", -3, Decimal("0.05"))}
BAD = ['"a",1', '"a",1,2.50,x', '"a",n/a,2.50', '"a",1,cheap', "a,99999999999,1.00", '"open,1,2.50', "  ", "a,1.5,1.00", "a,1,1.00,"]


def load(spark, tmp_path, *files):
    source = tmp_path / "export"
    source.mkdir()
    for at, lines in enumerate(files):
        (source / f"part-{at}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return load_csv(spark, str(source), SCHEMA, str(tmp_path / "table"), str(tmp_path / "quarantine"))


def test_good_records_load_and_broken_ones_keep_their_text(spark, tmp_path):
    header = "id,pieces,price"
    mixed = [line for pair in zip(BAD, list(GOOD) * 3) for line in pair]
    table, quarantine = load(spark, tmp_path, [header, *mixed], [header, *GOOD, BAD[0]])
    assert sorted(map(tuple, table.collect()), key=str) == sorted(GOOD.values(), key=str)
    assert sorted(row[0] for row in quarantine.collect()) == sorted(BAD)


def test_an_export_without_records_is_an_empty_table(spark, tmp_path):
    table, quarantine = load(spark, tmp_path, ["id,pieces,price"])
    assert (table.count(), quarantine.count()) == (0, 0)


def test_another_header_fails_the_load(spark, tmp_path):
    with pytest.raises(ValueError, match="header"):
        load(spark, tmp_path, ["id,price,pieces", "a,1,2"])
