"""Run the pipeline end to end, from source files to serving tables."""

import logging

from starmere.lake import Lake
from starmere.operators.quality import DEFAULT_GATE, RowLossGate
from starmere.plans import curation, landing, processing, serving
from starmere.storage.scratch import ScratchDirectory

log = logging.getLogger(__name__)


def run_lake(
    lake: Lake, landing_folder: str, salt: str, gate: RowLossGate = DEFAULT_GATE
) -> None:
    """Run the landing, processing and curation stages, then register the curated tables.

    A stage is complete once its counts are in the audit table. Rerunning with the same run id skips
    completed stages and restarts the others from the beginning. No stage reads the output of an
    incomplete one, and a serving table switches to its new version only once it is fully written.
    """
    stages = {
        landing.STAGE: lambda: landing.land_files(lake, landing_folder),
        processing.STAGE: lambda: _process_raw_zone(lake, salt, gate),
        curation.STAGE: lambda: curation.curate(lake),
    }
    for name, run_stage in stages.items():
        if lake.audit.has_finished(name):
            log.info("run %s, stage %s: finished earlier", lake.run_id, name)
        else:
            run_stage()
    serving.register_all(lake)


def _process_raw_zone(lake: Lake, salt: str, gate: RowLossGate) -> None:
    """Process the raw zone, first materialising it as a columnar table so the CSV files are parsed only once."""
    with ScratchDirectory(lake.spark) as scratch:
        processing.process_reviews(
            lake, scratch.keep(landing.read_typed_raw_zone(lake)), salt, gate=gate
        )
