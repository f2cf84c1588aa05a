"""End-to-end pipelines from landing files to the dashboard. Each step starts only after the previous one commits.

Jobs are idempotent: rerunning an interrupted job with the same load id writes no duplicate rows.
"""

from __future__ import annotations

from tillhouse.operators.cleaning import DEFAULT_RULES, SilverRules
from tillhouse.operators.constraints import require_counts_reconcile
from tillhouse.plans import audits, bronze, gold, marts, silver
from tillhouse.plans.runs import Counts, Run
from tillhouse.schema import FACTS, LANDING_FILES, LANDING_LINES, SILVER
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import Transaction


def validate_and_archive_files(
    run: Run, folder: LandingFolder, **origin: str | None
) -> dict[str, Counts]:
    """Validate landing files before a load and archive their lines for audit. See ``archive_files`` for ``origin``."""
    archive_counts = run.step("archive", bronze.archive_files, folder, **origin)
    landing_dfs = run.warehouse.read(LANDING_LINES), run.warehouse.read(LANDING_FILES)
    return {
        "archive": archive_counts,
        "file check": run.step("file check", audits.check_landing_files, *landing_dfs),
        "evidence": run.step_once(
            "evidence", folder.path, bronze.preserve_lines, *landing_dfs
        ),
    }


def full_refresh(
    run: Run, folder: LandingFolder, rules: SilverRules = DEFAULT_RULES
) -> dict[str, Counts]:
    """Load new landing rows into Bronze, then rebuild Silver and the fact table from all of Bronze."""
    return {
        "bronze": run.step_once(
            "bronze", folder.path, bronze.load_files, folder, only_new=True
        ),
        "silver": run.step("silver", silver.rebuild, rules),
        "gold": run.step("gold", _rebuild_gold),
    }


def hourly_increment(
    run: Run, folder: LandingFolder, rules: SilverRules = DEFAULT_RULES
) -> dict[str, Counts]:
    """Append the landing files to Bronze, then insert new rows into Silver and Gold. Existing rows are not modified."""
    return {
        "bronze": run.step_once("bronze", folder.path, bronze.load_files, folder),
        "silver": run.step("silver", silver.merge, rules),
        "gold": run.step("gold", gold.merge),
    }


def load_and_refresh_dashboard(
    run: Run,
    folder: LandingFolder,
    rules: SilverRules = DEFAULT_RULES,
    rebuild: bool = False,
) -> dict[str, Counts]:
    """Run ``hourly_increment``, or ``full_refresh`` if ``rebuild`` is set, then refresh the dashboard."""
    counts = (full_refresh if rebuild else hourly_increment)(run, folder, rules)
    return counts | {"dashboard": run.step("dashboard", marts.refresh_dashboard)}


def process_pending_loads(
    run: Run, rules: SilverRules = DEFAULT_RULES
) -> dict[str, Counts]:
    """Process pending Bronze loads through to Gold, for backfills and failure recovery.

    Dimensions and facts commit separately, and each step's bookmark commits atomically with its rows. On restart,
    completed steps have no new rows to read.
    """
    return {
        "silver": run.step("silver", silver.merge, rules),
        "dimensions": run.step("dimensions", gold.merge_dimensions),
        "gold": run.step("gold", gold.merge_facts),
    }


def _rebuild_gold(tx: Transaction) -> Counts:
    counts = gold.reload_facts(tx)
    require_counts_reconcile(
        "Silver rows",
        tx.count(SILVER),
        facts=tx.count(FACTS),
        undated=counts["rows_rejected"],
    )
    return counts
