"""Reports made from the shared totals against the single reports."""

import pytest

from edrscope.plans.reports import REPORTS, run_report
from edrscope.plans.shared_totals import report_from_totals, shared_totals
from edrscope.sources.gateways import gateway_pairs


@pytest.mark.parametrize(("folder", "listed", "as_written"), [("sf0.001", False, False), ("odd", False, False), ("odd", True, True)])
def test_equal_to_the_single_reports(spark, data_root, folder, listed, as_written):
    log, rules, dictionary = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("edr_logs", "ggsn_config", "content_dictionary"))
    pairs, dictionary = gateway_pairs(rules), dictionary if listed else None
    totals = shared_totals(log, dictionary, as_written)
    for name in REPORTS:
        single = run_report(name, log, pairs, dictionary, as_written)
        shared = report_from_totals(name, totals, pairs, as_written)
        assert shared.schema.simpleString() == single.schema.simpleString()
        assert shared.count() == single.count() > 0
        assert shared.exceptAll(single).isEmpty(), name
