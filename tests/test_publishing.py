"""Jobs that return one curated table keep the published model whole."""

import os

import pytest

import studyloom.jobs as jobs
from studyloom.plans.curated import check_publishable
from studyloom.schemas import CURATED_TABLES
from studyloom.sources.staging import with_ingested_at
from studyloom.sources.warehouse import Warehouse


@pytest.mark.parametrize("job", [jobs.build_studies, jobs.bridge_conditions, jobs.child_outcomes])
def test_single_table_jobs_leave_no_ids_of_an_older_build(spark, tmp_path, job):
    old = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    new, store = str(tmp_path / "new"), str(tmp_path / "store")
    records = spark.read.parquet(f"{old}/study_records.parquet")
    records.where("row_num % 3 = 0").write.parquet(f"{new}/study_records.parquet")
    jobs.build_curated_model(spark, old, warehouse=store)
    rows = job(spark, new, warehouse=store)

    published = {table: Warehouse(spark, store).read(table) for table in CURATED_TABLES}
    check_publishable(published | {"staging": with_ingested_at(spark.read.parquet(f"{new}/study_records.parquet"))})
    keys = published["studies"].select("study_id", "study_business_key")
    assert rows.count() > 0
    assert rows.select("study_id", "study_business_key").distinct().exceptAll(keys).count() == 0
