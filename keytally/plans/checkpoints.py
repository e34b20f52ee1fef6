"""Audit queries over decoded checkpoint metadata, job runs and the storage file listing."""

from pyspark.sql import DataFrame, SparkSession

from keytally.checkpoints import files, lineage, relocation, restarts, sizes
from keytally.jobs.loads import list_checkpoints, relocate_checkpoints
from keytally.sources.tables import CHECKPOINT_META, JOB_RUNS, RUN_STOPS, STORED_FILES
from keytally.storage import scratch_folder

# Fields each type of audit can prune on read. Paths and names make up most of the metadata.
_SIZES_EXCLUDED_FIELDS = (
    "file_name",
    "file_path",
    "state_dir",
    "kind",
    "first_group",
    "last_group",
)
_FILES_EXCLUDED_FIELDS = (
    "file_name",
    "state_dir",
    "operator_id",
    "own_bytes",
    "first_group",
    "last_group",
)
_KEY_GROUPS_EXCLUDED_FIELDS = (
    "shared_files",
    "operator_files",
    "state_dir",
    "kind",
    "own_bytes",
)

# One CTE per nesting level. Operators and subtasks get surrogate keys because IDs may repeat.
_FLATTENED_METADATA_CTES = """
    WITH RECURSIVE readable AS (FROM checkpoint_meta WHERE len(operators) > 0),
    operators AS MATERIALIZED (
        SELECT checkpoint_id, run_id, completed_ms, row_number() OVER () AS operator_no, o.*
        FROM (SELECT *, unnest(operators) AS o FROM checkpoint_meta) WHERE o IS NOT NULL),
    subtasks AS MATERIALIZED (
        SELECT * EXCLUDE (s, subtasks), row_number() OVER () AS subtask_no, s.*
        FROM (SELECT *, unnest(subtasks) AS s FROM operators) WHERE s IS NOT NULL),
    handles AS (
        SELECT * EXCLUDE (h, keyed_state, operator_files), h.*
        FROM (SELECT *, unnest(keyed_state) AS h FROM subtasks) WHERE h IS NOT NULL),
    files AS (
        SELECT * EXCLUDE (f), f.* FROM (
            SELECT * EXCLUDE (shared_files), true AS keyed, unnest(shared_files) AS f FROM handles
            UNION ALL BY NAME
            SELECT * EXCLUDE (keyed_state, operator_files), false AS keyed,
                   unnest(operator_files) AS f
            FROM subtasks)
        WHERE f IS NOT NULL),
    paths AS (FROM files WHERE file_path IS NOT NULL),
    pieces AS (
        SELECT operator_no, subtask_no, keyed, size_bytes FROM files
        UNION ALL SELECT operator_no, subtask_no, true, own_bytes FROM handles),
    sized AS (
        SELECT * EXCLUDE (subtasks), (
            SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM pieces
            WHERE pieces.operator_no = operators.operator_no) AS state_bytes
        FROM operators)
"""

_NORMALIZED_PATH = (
    "regexp_replace(file_path, '^[A-Za-z][-A-Za-z0-9+.]*:(//[^/]*)?', '')"
)

LISTING_SQL = f"""{_FLATTENED_METADATA_CTES},
    items AS (
        SELECT operator_no, subtask_index, 'sst' AS item, file_name, {_NORMALIZED_PATH} AS location,
               NULL::INT AS key_group
        FROM files WHERE kind = 'incremental'
        UNION ALL
        SELECT operator_no, subtask_index, 'operator_file', NULL, {_NORMALIZED_PATH}, NULL
        FROM paths WHERE NOT keyed
        UNION ALL
        SELECT operator_no, subtask_index, 'directory', NULL, state_dir, NULL
        FROM handles WHERE kind = 'directory'
        UNION ALL
        SELECT operator_no, subtask_index, 'key_group', NULL, NULL,
               unnest(generate_series(first_group, last_group))::INT
        FROM handles WHERE kind = 'directory')
    SELECT checkpoint_id, operator_id, subtask_index, item, NULL::BIGINT AS state_bytes,
           file_name, location, key_group
    FROM items JOIN sized USING (operator_no) WHERE sized.state_bytes <> 0
    UNION ALL
    SELECT checkpoint_id, operator_id, NULL, 'operator', state_bytes, NULL, NULL, NULL FROM sized
"""


def checkpoint_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all checkpoints into operators, state files, state directories and key groups."""
    return list_checkpoints(
        CHECKPOINT_META.read(spark, data_dir), scratch_folder(spark, "listing")
    )


OPERATOR_SIZES_SQL = f"""{_FLATTENED_METADATA_CTES},
    per_subtask AS (
        SELECT subtasks.operator_no, subtask_no,
               coalesce(sum(size_bytes) FILTER (keyed), 0) AS keyed_size,
               coalesce(sum(size_bytes), 0) AS size
        FROM subtasks LEFT JOIN pieces USING (subtask_no) GROUP BY ALL)
    SELECT checkpoint_id, operator_id, count(subtask_no) AS subtasks,
           coalesce(sum(keyed_size), 0)::BIGINT AS keyed_bytes,
           coalesce(sum(size - keyed_size), 0)::BIGINT AS operator_bytes,
           coalesce(sum(size), 0)::BIGINT AS state_bytes,
           coalesce(max(size), 0)::BIGINT AS largest_subtask_bytes
    FROM operators LEFT JOIN per_subtask USING (operator_no) GROUP BY 1, 2
"""


def operator_state_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed and non-keyed state size of each checkpointed operator."""
    return sizes.compute_operator_sizes(
        CHECKPOINT_META.read(spark, data_dir, skip=_SIZES_EXCLUDED_FIELDS)
    )


KEY_GROUP_COVERAGE_SQL = f"""{_FLATTENED_METADATA_CTES},
    expectations AS (
        SELECT checkpoint_id, operator_id, greatest(max(max_parallelism), 0)::BIGINT AS expected
        FROM operators GROUP BY ALL
        HAVING bool_or(operator_no IN (SELECT operator_no FROM handles))),
    held AS (
        SELECT checkpoint_id, operator_id, g, count(*) AS holders
        FROM (SELECT *, unnest(generate_series(first_group, last_group)) AS g FROM handles)
        GROUP BY ALL)
    SELECT e.checkpoint_id, e.operator_id, expected AS expected_groups,
           expected - count(g) FILTER (g >= 0 AND g < expected) AS missing_groups,
           count(g) FILTER (g >= 0 AND g < expected AND holders > 1) AS doubled_groups,
           count(g) FILTER (g < 0 OR g >= expected) AS stray_groups,
           missing_groups + doubled_groups + stray_groups = 0 AS is_complete
    FROM expectations e LEFT JOIN held
    ON e.checkpoint_id = held.checkpoint_id AND e.operator_id IS NOT DISTINCT FROM held.operator_id
    GROUP BY 1, 2, 3
"""


def key_group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each checkpointed operator's subtasks cover every key group exactly once."""
    return sizes.check_key_groups(
        CHECKPOINT_META.read(spark, data_dir, skip=_KEY_GROUPS_EXCLUDED_FIELDS)
    )


GROWTH_FORECAST_SQL = f"""{_FLATTENED_METADATA_CTES},
    points AS (
        SELECT run_id, checkpoint_id, completed_ms,
               completed_ms::HUGEINT - max(completed_ms) OVER (PARTITION BY run_id) - 86400000 AS x,
               (SELECT coalesce(sum(state_bytes), 0)::BIGINT FROM sized
                WHERE sized.checkpoint_id = readable.checkpoint_id) AS y
        FROM readable)
    SELECT run_id, count(*) AS checkpoints,
           last(y ORDER BY completed_ms, checkpoint_id) AS last_bytes,
           (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
               AS forecast_bytes
    FROM points GROUP BY run_id HAVING count(DISTINCT completed_ms) >= 3
"""


def state_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each run's state size one day ahead to detect unbounded state growth."""
    return sizes.forecast_growth(
        CHECKPOINT_META.read(spark, data_dir, skip=_SIZES_EXCLUDED_FIELDS)
    )


FILE_USAGE_SQL = f"""{_FLATTENED_METADATA_CTES}
    SELECT file_path, max(size_bytes) AS size_bytes, count(DISTINCT checkpoint_id) AS checkpoints,
           count(DISTINCT run_id) AS runs, min(completed_ms) AS first_used_ms,
           max(completed_ms) AS last_used_ms
    FROM paths WHERE kind = 'incremental' GROUP BY file_path
"""


def shared_file_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkpoint and run counts and first and last use for each incremental state file."""
    return files.summarize_file_usage(
        CHECKPOINT_META.read(spark, data_dir, skip=_FILES_EXCLUDED_FIELDS)
    )


UPLOAD_SIZES_SQL = f"""{_FLATTENED_METADATA_CTES},
    named AS (SELECT checkpoint_id, file_path, max(size_bytes) AS size FROM paths GROUP BY ALL),
    bases AS (
        SELECT checkpoint_id, coalesce(
            lag(checkpoint_id) OVER (PARTITION BY run_id ORDER BY completed_ms, checkpoint_id),
            restored_from) AS base_checkpoint_id
        FROM readable LEFT JOIN job_runs USING (run_id)),
    compared AS (
        SELECT *, EXISTS (
            FROM named base
            WHERE base.checkpoint_id = base_checkpoint_id AND base.file_path = own.file_path) reused
        FROM bases LEFT JOIN named own USING (checkpoint_id))
    SELECT checkpoint_id, base_checkpoint_id, count(file_path) FILTER (NOT reused) AS new_files,
           coalesce(sum(size) FILTER (NOT reused), 0)::BIGINT AS new_bytes,
           count(file_path) FILTER (reused) AS reused_files,
           coalesce(sum(size) FILTER (reused), 0)::BIGINT AS reused_bytes
    FROM compared GROUP BY ALL
"""


def checkpoint_upload_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes each checkpoint added or reused from the previous checkpoint."""
    checkpoints = CHECKPOINT_META.read(spark, data_dir, skip=_FILES_EXCLUDED_FIELDS)
    return files.compute_upload_sizes(checkpoints, JOB_RUNS.read(spark, data_dir))


ORPHAN_FILES_SQL = f"""{_FLATTENED_METADATA_CTES},
    needed AS (
        SELECT last(checkpoint_id ORDER BY completed_ms, checkpoint_id) AS checkpoint_id
        FROM readable LEFT JOIN job_runs USING (run_id)
        WHERE ended_ms IS NULL OR keep_checkpoints IS DISTINCT FROM false GROUP BY run_id
        UNION SELECT restored_from FROM job_runs WHERE ended_ms IS NULL)
    SELECT file_path,
           if(file_path IN (SELECT file_path FROM paths), 'expired', 'unreferenced') AS reason,
           max(size_bytes) AS size_bytes, max(modified_ms) AS modified_ms
    FROM stored_files
    WHERE file_path NOT IN (SELECT file_path FROM paths JOIN needed USING (checkpoint_id))
    GROUP BY 1, 2
"""


def orphan_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that are not referenced by any checkpoint that must be retained."""
    checkpoints = CHECKPOINT_META.read(spark, data_dir, skip=_FILES_EXCLUDED_FIELDS)
    runs = JOB_RUNS.read(spark, data_dir)
    stored_files = STORED_FILES.read(spark, data_dir)
    return files.find_orphan_files(checkpoints, runs, stored_files)


_DAMAGED_FILES_CTE = """
    damaged AS (
        SELECT DISTINCT checkpoint_id, run_id, file_path, size_bytes,
               if(file_path IN (SELECT file_path FROM stored_files), 'wrong_size', 'missing')
                   AS problem
        FROM paths WHERE NOT EXISTS (
            FROM stored_files listed WHERE listed.file_path = paths.file_path
            AND coalesce(listed.size_bytes = paths.size_bytes, true)))
"""

DAMAGED_FILES_SQL = f"{_FLATTENED_METADATA_CTES}, {_DAMAGED_FILES_CTE} FROM damaged"


def damaged_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing files and size mismatches that prevent checkpoints from being restored."""
    checkpoints = CHECKPOINT_META.read(spark, data_dir, skip=_FILES_EXCLUDED_FIELDS)
    return files.find_damaged_files(checkpoints, STORED_FILES.read(spark, data_dir))


LATEST_RESTORABLE_SQL = f"""{_FLATTENED_METADATA_CTES}, {_DAMAGED_FILES_CTE},
    verdicts AS (
        SELECT *, len(operators) > 0 AND checkpoint_id NOT IN (SELECT checkpoint_id FROM damaged) ok
        FROM checkpoint_meta)
    SELECT job_name, count(checkpoint_id) AS checkpoints,
           count(*) FILTER (ok) AS restorable_checkpoints,
           last(checkpoint_id ORDER BY completed_ms, checkpoint_id) FILTER (ok) AS checkpoint_id,
           last(run_id ORDER BY completed_ms, checkpoint_id) FILTER (ok) AS run_id,
           max(completed_ms) FILTER (ok) AS completed_ms
    FROM job_runs LEFT JOIN verdicts USING (run_id) WHERE job_name IS NOT NULL GROUP BY job_name
"""


def latest_restorable_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest checkpoint whose files all exist with the expected size."""
    checkpoints = CHECKPOINT_META.read(spark, data_dir, skip=_FILES_EXCLUDED_FIELDS)
    runs = JOB_RUNS.read(spark, data_dir)
    stored_files = STORED_FILES.read(spark, data_dir)
    return files.get_latest_restorable_checkpoints(checkpoints, runs, stored_files)


RESTORE_COMPARISON_SQL = f"""{_FLATTENED_METADATA_CTES},
    restores AS (
        SELECT run_id, restored_from, first(checkpoint_id ORDER BY completed_ms, checkpoint_id) own
        FROM job_runs JOIN readable USING (run_id)
        WHERE restored_from IN (SELECT checkpoint_id FROM readable) GROUP BY ALL),
    pooled AS (
        SELECT checkpoint_id, operator_id, max(parallelism) AS parallelism,
               sum(state_bytes)::BIGINT AS size
        FROM sized WHERE operator_id IS NOT NULL GROUP BY ALL)
    SELECT run_id, operator_id,
           CASE WHEN was.size IS NULL THEN 'added'
                WHEN now.size IS NULL THEN if(was.size = 0, 'removed', 'state_lost')
                WHEN was.parallelism <> now.parallelism THEN 'rescaled' ELSE 'kept' END AS status,
           was.parallelism AS old_parallelism, now.parallelism AS new_parallelism,
           was.size AS old_bytes
    FROM (FROM restores JOIN pooled ON restored_from = checkpoint_id) was
    FULL JOIN (FROM restores JOIN pooled ON own = checkpoint_id) now USING (run_id, operator_id)
"""


def upgrade_state_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restored run's operators with those in its source checkpoint."""
    checkpoints = CHECKPOINT_META.read(spark, data_dir, skip=_SIZES_EXCLUDED_FIELDS)
    return lineage.compare_restores(checkpoints, JOB_RUNS.read(spark, data_dir))


RESTORE_ROOTS_SQL = """
    WITH RECURSIVE parents AS (
        SELECT run.run_id, run.restored_from, parent.run_id AS parent_id
        FROM job_runs run LEFT JOIN checkpoint_meta ON run.restored_from = checkpoint_id
        LEFT JOIN job_runs parent ON checkpoint_meta.run_id = parent.run_id),
    descent AS (
        SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth,
               restored_from IS NOT NULL AS is_broken
        FROM parents WHERE parent_id IS NULL
        UNION ALL
        SELECT parents.run_id, root_run_id, depth + 1, is_broken
        FROM descent JOIN parents ON parent_id = descent.run_id)
    SELECT run_id, root_run_id, depth, coalesce(is_broken, true) AS is_broken
    FROM job_runs LEFT JOIN descent USING (run_id)
"""


def restore_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's restore lineage back to the root run where its state originated."""
    runs = JOB_RUNS.read(spark, data_dir)
    return lineage.trace_restore_lineage(CHECKPOINT_META.read(spark, data_dir), runs)


FILE_SHARING_GROUPS_SQL = f"""{_FLATTENED_METADATA_CTES},
    uses AS (SELECT DISTINCT run_id, file_path FROM paths WHERE keyed),
    links AS (
        SELECT DISTINCT x.run_id AS a, y.run_id AS b FROM uses x JOIN uses y USING (file_path)),
    reach AS (
        SELECT run_id, run_id AS other FROM checkpoint_meta
        UNION SELECT run_id, b FROM reach JOIN links ON other = a),
    members AS (SELECT run_id, min(other) AS group_id FROM reach GROUP BY run_id)
    SELECT run_id, group_id, group_runs, group_files FROM members JOIN (
        SELECT group_id, count(DISTINCT run_id) AS group_runs,
               count(DISTINCT file_path) AS group_files
        FROM members LEFT JOIN uses USING (run_id) GROUP BY group_id) USING (group_id)
"""


def shared_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs that share state files and must therefore be moved or deleted together."""
    return lineage.group_runs_by_shared_files(
        CHECKPOINT_META.read(spark, data_dir, skip=_FILES_EXCLUDED_FIELDS)
    )


RESTORE_COSTS_SQL = """
    SELECT run.run_id, run.job_name, used.run_id AS source_run_id,
           run.started_ms - source.ended_ms AS downtime_ms,
           source.ended_ms - used.completed_ms AS redone_ms,
           (SELECT count(*) FROM checkpoint_meta other
            WHERE other.run_id = used.run_id AND len(other.operators) > 0
              AND [other.completed_ms, other.checkpoint_id]
                  > [used.completed_ms, used.checkpoint_id]) AS newer_checkpoints
    FROM job_runs run JOIN checkpoint_meta used ON run.restored_from = used.checkpoint_id
    LEFT JOIN job_runs source ON used.run_id = source.run_id
"""


def restore_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime and reprocessing time per restore, for tuning the checkpoint interval."""
    runs = JOB_RUNS.read(spark, data_dir)
    return restarts.compute_restore_costs(CHECKPOINT_META.read(spark, data_dir), runs)


STOP_BURSTS_SQL = """
    WITH failures AS (
        SELECT DISTINCT stop_id, job_name, stopped_ms FROM run_stops JOIN job_runs USING (run_id)
        WHERE reason = 'failed' AND job_name IS NOT NULL)
    SELECT job_name, count(*) AS stops, max(recent) AS most_stops,
           first(stopped_ms ORDER BY recent DESC, stopped_ms) AS burst_ended_ms
    FROM (SELECT *, count(*) OVER last_hour AS recent FROM failures
          WINDOW last_hour AS (PARTITION BY job_name ORDER BY stopped_ms RANGE 3600000 PRECEDING))
    GROUP BY job_name
"""


def failure_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's peak failures in a sliding hour, for tuning its failure-rate limit."""
    return restarts.compute_failure_bursts(
        RUN_STOPS.read(spark, data_dir), JOB_RUNS.read(spark, data_dir)
    )


OLD_ROOT = "hdfs://store-a.invalid:8020/"
NEW_ROOT = "hdfs://store-c.invalid/moved/"

RELOCATED_FILES_SQL = f"""{_FLATTENED_METADATA_CTES},
    judged AS (
        SELECT *, CASE WHEN file_path IS NULL THEN 'inline'
                       WHEN NOT starts_with(file_path, '{OLD_ROOT}') THEN 'elsewhere'
                       WHEN file_path IN (SELECT file_path FROM stored_files) THEN 'moved'
                       ELSE 'missing' END AS action
        FROM files)
    SELECT checkpoint_id, operator_id, subtask_index, file_name,
           if(action = 'moved', '{NEW_ROOT}' || file_path[{len(OLD_ROOT) + 1}:], file_path)
               AS file_path,
           size_bytes, action
    FROM judged
"""


def checkpoint_relocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the metadata for a storage migration and return the action for each file entry."""
    checkpoints = CHECKPOINT_META.read(spark, data_dir)
    stored_files = STORED_FILES.read(spark, data_dir)
    output = scratch_folder(spark, "relocation")
    missing_files = relocate_checkpoints(
        checkpoints, output, stored=stored_files, old_root=OLD_ROOT, new_root=NEW_ROOT
    )
    return relocation.list_relocated_files(
        checkpoints, missing_files, OLD_ROOT, NEW_ROOT
    )
