"""Every batch job against its reference SQL on the small tables with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import _data_root, duck_for
from tests.test_message_jobs import ORACLES as MESSAGE_ORACLES
from tests.test_rpc_jobs import ORACLES as RPC_ORACLES
from tests.test_text_jobs import ORACLES as TEXT_ORACLES
from tests.test_vector_jobs import ORACLES as VECTOR_ORACLES

ALL = TEXT_ORACLES + VECTOR_ORACLES + MESSAGE_ORACLES + RPC_ORACLES


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", ALL, ids=[j.__name__ for j, _ in ALL])
def test_odd_tables_match_reference_sql(spark, odd_dir, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), odd_duck.execute(sql).fetchall())
