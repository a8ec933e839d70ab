WITH writes AS (
    SELECT *, CASE
        WHEN json_type(entry, '$.tolerance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(trunc(TRY_CAST(entry ->> 'tolerance' AS DOUBLE)) AS INT)
        WHEN regexp_full_match(entry ->> 'tolerance', ' *[+-]?[0-9]+ *') THEN TRY_CAST(entry ->> 'tolerance' AS INT)
    END AS granulegap
    FROM {{registration_entries}}
),
winning AS (
    SELECT shortname, versionid, granulegap, request_id
    FROM writes
    WHERE granulegap IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shortname, versionid ORDER BY received_at DESC, request_id DESC, entry_no DESC
    ) = 1
)
SELECT * FROM winning
UNION ALL BY NAME
SELECT * FROM tolerances ANTI JOIN winning USING (shortname, versionid)
