"""Usual status courses and distinct customers of any period, against plain counting."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

from casework.operators.awards import status_paths
from casework.plans import history
from casework.sources.tables import read_json_case_files, read_table


def test_status_paths_equal_plain_counting(spark, sf_mid):
    table = read_table(spark, sf_mid, "compensation_history", ["sfdc_comp_typ_id", "comp_lst_mdfd_ts", "comp_stt_cd"])
    seen = defaultdict(set)
    for award, changed, status in table.collect():
        if status is not None:
            seen[award].add((changed, status.strip().upper()))
    counts = Counter()
    for versions in seen.values():
        course = [status for _, status in sorted(versions)]
        counts.update({c for n in range(1, 6) for c in itertools.combinations(course, n)})
    expected = {">".join(c): n for c, n in counts.items() if n >= 0.05 * len(seen)}
    found = {r.path: r.awards for r in status_paths(table, support=0.05).collect()}
    assert found == expected and "REQUESTED>IN-PROGRESS>COMPLETED" in found


def test_status_paths_of_an_empty_table(spark):
    assert status_paths(spark.createDataFrame([], "sfdc_comp_typ_id string, comp_lst_mdfd_ts timestamp, comp_stt_cd string")).collect() == []


def test_customers_of_any_period(spark, sf_mid, tmp_path):
    rows = [(r.pcid, r.fdbk_crtd_ts.astimezone(dt.timezone.utc).date()) for r in read_table(spark, sf_mid, "feedback_history", ["pcid", "fdbk_crtd_ts"]).collect()]
    found = history.complainants_by_period(spark, sf_mid, str(tmp_path / "days")).collect()
    assert len(found) == 3 * len({d.replace(day=1) for p, d in rows if p})
    for r in found:
        true = len({p for p, d in rows if p and r.first_day <= d <= r.last_day})
        assert abs(r.customers - true) <= max(1, 0.03 * true)


def test_landed_files_are_numbered_as_they_arrive(spark, tmp_path):
    for i, name in enumerate("cab"):
        (tmp_path / f"{name}.json").write_text("{}")
        os.utime(tmp_path / f"{name}.json", (1_700_000_000 + i, 1_700_000_000 + i))
    names = [r.file_name[-6] for r in read_json_case_files(spark, str(tmp_path)).orderBy("doc_seq").collect()]
    assert names == ["c", "a", "b"]
