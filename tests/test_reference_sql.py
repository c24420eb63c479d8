"""Each job against its reference SQL (DuckDB over the same Parquet files).

Jobs are paired with the ``<NAME>_SQL`` constant of the same name in the plan modules.
Run on the smallest scale and on the copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cohortkit.jobs import analyses, tables
from cohortkit.plans import charges, cohorts, completion, follow_up, population, progression, quality, reports, review_lists, standard, therapy
from cohortkit.plans import tables as saved
from tests.oracle import compare, duck

PLAN_MODULES = (cohorts, reports, progression, therapy, follow_up, quality, saved, population, review_lists, charges, standard, completion)
SQL_ALIASES = {"pharmacy_claims_by_ndc": therapy.PHARMACY_CLAIMS_BY_NDC_SQL}


def _pairs():
    sql = {}
    for mod in PLAN_MODULES:
        for k, v in vars(mod).items():
            if k.endswith("_SQL") and not k.startswith("_") and isinstance(v, str):
                sql[k[:-4].lower()] = v
    sql.update(SQL_ALIASES)
    out = []
    for mod in (analyses, tables):
        for name, fn in vars(mod).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                if name in sql:
                    out.append((name, fn, sql[name]))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


def test_every_job_with_sql_is_paired():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    compare(job(spark, d), duck(d), sql)
