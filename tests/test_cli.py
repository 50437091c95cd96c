"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from seealso import cli
from tests.sample_site import at
from tests.support import rows


def test_job_that_writes_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build_whitelist", "--input", "somewhere"])
    assert "--output" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["recommend_by_tfidf", "recommend_by_term_counts"])
def test_content_job_options_are_parsed(job):
    command = f"{job} --input a --output b --length 5 --whitelist-from c"
    job_kwargs = cli._build_job_kwargs(cli.build_parser().parse_args(command.split()))
    assert (job_kwargs["length"], job_kwargs["rules"].whitelist_from) == (5, "c")
