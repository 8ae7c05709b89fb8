"""Tables that change together: a stop at any point, and what stays on disk."""

from __future__ import annotations

import os

import pytest
from lapse.sources.incremental import VersionedTable
from lapse.sources.table_set import (
    ERASE_INACTIVE_PEOPLE_SQL, PEOPLE_TABLES, TableSet, erase_inactive_people,
)
from lapse.sources.tables import Tables


def test_a_stop_while_a_pointer_is_written_keeps_the_old_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(3))
    (tmp_path / "t" / "_CURRENT.next-1").write_text("")
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5
