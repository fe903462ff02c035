"""DuckDB reference queries for the loading jobs. Newly assigned surrogate keys are excluded."""

from claimstar.jobs.cleaning_sql import (
    CLEAN_CLAIMS,
    REJECTION_REASON,
    QUARANTINED_CLAIMS,
    TYPED_CLAIMS,
    valid_claims_sql,
    deduplicate_sql,
    standardize_sql,
    fill_defaults_sql,
)

MEETS_CONSTRAINTS = """
    coalesce(
        length(claim_id) <= 15 AND length(patient_id) <= 15
        AND provider_id IN (SELECT provider_id FROM dim_provider)
        AND payer_id IN (SELECT payer_id FROM dim_payer)
        AND cpt_code IN (SELECT cpt_code FROM dim_cpt)
        AND (denial_code = 'NONE' OR denial_code IN (SELECT denial_code FROM dim_denial_reason))
        AND service_date IN (SELECT date_key FROM dim_date),
        false)
"""

LOADED_CLAIMS = f"SELECT * FROM ({CLEAN_CLAIMS}) WHERE {MEETS_CONSTRAINTS}"
APPENDED_CLAIMS = (
    f"SELECT * FROM ({LOADED_CLAIMS}) ANTI JOIN fact_claims USING (claim_id)"
)
LOADABLE_RECORDS = f"SELECT DISTINCT * FROM ({valid_claims_sql('FROM claim_feed')}) WHERE {MEETS_CONSTRAINTS}"

TABLE_REPLACE = "SELECT * FROM fact_claims"

STRICT_LOAD = f"""
    SELECT claim_id, if(reason ISNULL, 'loaded', 'quarantined') AS outcome, reason AS rejection_reason
    FROM (
        SELECT claim_id, coalesce({REJECTION_REASON}, CASE
            WHEN submitted_date ISNULL THEN 'Missing or unparseable submitted_date'
            WHEN {MEETS_CONSTRAINTS} THEN NULL
            WHEN claim_id ISNULL THEN 'Missing claim_id'
            WHEN patient_id ISNULL THEN 'Missing patient_id'
            WHEN provider_id ISNULL THEN 'Missing provider_id'
            WHEN payer_id ISNULL THEN 'Missing payer_id'
            WHEN cpt_code ISNULL THEN 'Missing cpt_code'
            WHEN length(claim_id) > 15 THEN 'Over-long claim_id'
            WHEN length(patient_id) > 15 THEN 'Over-long patient_id'
            WHEN length(cpt_code) > 10 THEN 'Over-long cpt_code'
            WHEN length(denial_code) > 10 THEN 'Over-long denial_code'
            WHEN provider_id NOT IN (SELECT provider_id FROM dim_provider) THEN 'Unknown provider_id'
            WHEN payer_id NOT IN (SELECT payer_id FROM dim_payer) THEN 'Unknown payer_id'
            WHEN cpt_code NOT IN (SELECT cpt_code FROM dim_cpt) THEN 'Unknown cpt_code'
            WHEN denial_code <> 'NONE' AND denial_code NOT IN (SELECT denial_code FROM dim_denial_reason)
                THEN 'Unknown denial_code'
            ELSE 'Unknown service_date' END) AS reason
        FROM ({fill_defaults_sql(TYPED_CLAIMS)}))
"""

LOAD_RECONCILIATION = f"""
    SELECT count(*) AS raw_rows,
        count(DISTINCT trim(claim_id, ' ')) AS distinct_claim_ids,
        (SELECT count(*) FROM ({LOADED_CLAIMS})) AS loaded_to_fact,
        (SELECT count(*) FROM ({QUARANTINED_CLAIMS})) AS quarantined,
        count(DISTINCT trim(claim_id, ' ')) - (
            SELECT count(*) FROM (
                SELECT claim_id FROM ({LOADED_CLAIMS}) UNION ALL SELECT claim_id FROM ({QUARANTINED_CLAIMS})
            )) AS unaccounted_for,
        (SELECT count(*) FROM ({TYPED_CLAIMS}) WHERE {REJECTION_REASON} ISNULL AND submitted_date ISNULL)
            AS no_submitted_date,
        (SELECT count(*) FROM ({CLEAN_CLAIMS}) WHERE NOT {MEETS_CONSTRAINTS}) AS constraint_breakers
    FROM raw_claims
"""

STAGE_ROW_COUNTS = f"""
    SELECT 'raw_rows' AS stage, count(*) AS row_count FROM raw_claims
    UNION ALL SELECT 'deduplicated', count(*) FROM ({TYPED_CLAIMS})
    UNION ALL SELECT 'quarantined', count(*) FROM ({QUARANTINED_CLAIMS})
    UNION ALL SELECT 'accepted', count(*) FROM ({CLEAN_CLAIMS})
    UNION ALL SELECT 'violations', count(*) FROM ({CLEAN_CLAIMS}) WHERE NOT {MEETS_CONSTRAINTS}
    UNION ALL SELECT 'inserted', count(*) FROM ({LOADED_CLAIMS})
"""

BATCH_LOAD_WITH_RESTART = f"""
    WITH RECURSIVE claims AS MATERIALIZED ({deduplicate_sql("FROM claim_feed", ", batch_no")}),
    batches AS MATERIALIZED (
        SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS position, sum(copies)::BIGINT AS raw_rows,
            count(*) AS deduplicated, count({REJECTION_REASON}) AS quarantined
        FROM ({standardize_sql("FROM claims")}) GROUP BY batch_no),
    good AS MATERIALIZED (
        SELECT position, claim_id, {MEETS_CONSTRAINTS} AS fits,
            coalesce(claim_id IN (SELECT claim_id FROM fact_claims), false) AS was_loaded
        FROM ({valid_claims_sql("FROM claims")}) JOIN batches USING (batch_no)),
    steps AS (
        SELECT 0::BIGINT AS position, []::BIGINT[] AS taken, 0::BIGINT AS violations, 0::BIGINT AS inserted
        UNION ALL
        SELECT b.position, if(n.bad = 0, list_append(s.taken, b.position), s.taken), n.bad, if(n.bad = 0, n.fresh, 0)
        FROM steps s JOIN batches b ON b.position = s.position + 1, LATERAL (
            SELECT count(*) AS fresh, count(*) FILTER (NOT fits) AS bad FROM good g
            WHERE g.position = b.position AND NOT was_loaded AND NOT EXISTS (
                SELECT 1 FROM good e WHERE e.claim_id = g.claim_id AND list_contains(s.taken, e.position))) n)
    SELECT batch_no, raw_rows, deduplicated, quarantined,
        (SELECT count(*) FROM good WHERE good.position = batches.position) AS accepted, violations, inserted,
        ((SELECT count(*) FROM fact_claims) + sum(inserted) OVER (ORDER BY position))::BIGINT AS fact_rows
    FROM batches JOIN steps USING (position)
"""

MERGED_CLAIMS = f"""
    WITH latest AS (
        SELECT * EXCLUDE (record_id, batch_no, changed_at) FROM ({LOADABLE_RECORDS})
        QUALIFY 1 = row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, record_id DESC)),
    stored AS (SELECT * EXCLUDE (claim_key) FROM fact_claims),
    changed AS (FROM latest EXCEPT FROM stored)
    SELECT *, if(claim_id IN (SELECT claim_id FROM stored), 'updated', 'inserted') AS action FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (claim_id)
"""

QUARANTINE_REPLAY = f"""
    WITH corrections AS (
        SELECT * FROM ({LOADABLE_RECORDS}) WHERE claim_id <> ''
        QUALIFY 1 = row_number() OVER (PARTITION BY claim_id ORDER BY changed_at, record_id))
    SELECT claim_id, rejection_reason, record_id NOTNULL AS released, record_id, changed_at AS corrected_at,
        claim_status, billed_amount
    FROM ({QUARANTINED_CLAIMS}) LEFT JOIN corrections USING (claim_id)
"""

MONTHLY_SUMMARY_REFRESH = f"""
    SELECT payer_id, date_trunc('month', service_date)::DATE AS service_month, count(*) AS total_claims,
        count(*) FILTER (is_denied = 1) AS denied_claims,
        count(*) FILTER (claim_status = 'Pending') AS pending_claims,
        coalesce(sum(billed_amount) FILTER (is_denied = 1), 0) AS total_denied_billed,
        sum(paid_amount) AS total_paid
    FROM ({MERGED_CLAIMS}) GROUP BY ALL
"""
