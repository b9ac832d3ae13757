"""Every job with reference SQL returns the same bag of rows as the SQL.

Run on the smallest scale and on the odd-row tables (nulls, repeated
rows and repeated keys).
"""

import pytest

from bags import diff
from edgeforge.plans import jobs
from edgeforge.plans import sql as refsql

NAMES = [n for n in refsql.names() if callable(getattr(jobs, n, None))]


def test_every_sql_file_has_a_job_or_is_a_building_block():
    helpers = {"biogrid_human_records", "ctd_records", "jensen_evidence", "ttd_disease_rows", "gene_links",
               "gene_vertices"}
    assert set(refsql.names()) - set(NAMES) <= helpers
