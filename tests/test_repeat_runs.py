"""Running a loading job twice in one session over different folders returns each folder's
own rows, never tables left registered by the earlier run."""

import os

from quarry.jobs import warehouse


def test_second_run_reads_its_own_tables(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    larger = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = warehouse.load_vaccinations_job(spark, small).count()
    b = warehouse.load_vaccinations_job(spark, larger).count()
    again = warehouse.load_vaccinations_job(spark, small).count()
    assert a != b and a == again
