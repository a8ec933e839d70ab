SELECT collection_id, short_name, version_id, coalesce(granulegap, 0) AS tolerance, (
    SELECT count(*) FROM tolerances other
    WHERE other.shortname || '___' || replace(other.versionid, '.', '_') = collection_id
        AND (other.shortname != short_name OR other.versionid != version_id)
) AS missed_rows
FROM {{split_ids}} LEFT JOIN tolerances ON shortname = short_name AND versionid = version_id
