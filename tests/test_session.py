"""Work folder, scratch locations and identifier handling."""

from __future__ import annotations

import pytest

from tradeloom.session import is_identifier, quote_identifier, quote_string, scratch_database, scratch_path, work_dir


def test_work_dir_is_the_checkpoint_dir(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_scratch_paths_are_fresh(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(work_dir(spark))


def test_scratch_database_is_created_at_its_location(spark):
    name, location = scratch_database(spark, "t_session")
    assert spark.catalog.databaseExists(name)
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE {quote_identifier(name)}").collect()}
    assert location in described["Location"]


def test_identifiers():
    assert is_identifier("spark_course") and is_identifier("_x1")
    # made-up names that must be rejected before they reach SQL text
    for bad in ["1db", "db-name", "db name", "", None, "db;drop"]:
        assert not is_identifier(bad)
    with pytest.raises(ValueError):
        quote_identifier("db;drop")
    assert quote_string("it's") == "'it\\'s'"
