import pytest

from tests.plans.jobs import ALL_JOBS
from tests.support.archives import (
    write_edge_case_archive,
    sample_archive,
    write_archive,
)
from tests.support.compare import JobRuns
from tests.support.sessions import CLUSTER_SCALE_SETTINGS


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def runs(request, spark, tmp_path_factory):
    """Provide all job results for the sample, edge-case (with cluster-scale settings) and empty archives."""
    if request.param == "sample":
        return JobRuns(spark, {}, sample_archive("sf0.01"), ALL_JOBS)
    archive_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return JobRuns(
            spark,
            CLUSTER_SCALE_SETTINGS,
            write_edge_case_archive(archive_dir),
            ALL_JOBS,
        )
    return JobRuns(spark, {}, write_archive(archive_dir), ALL_JOBS)
