-- Chains grown link by link from the versions that have no parent.
WITH RECURSIVE stated AS (
    SELECT struct_pack(
            code_number, city_id, vertical, cycle_type, start_date, end_date, organization_id,
            store_id := coalesce(store_id, '')
        ) AS entry,
        batch_id, bool_or(row_type = 'ORIGINAL') AS is_original, max(reference_batch_id) AS named
    FROM submissions
    WHERE row_type IN ('ORIGINAL', 'RESTATEMENT')
    GROUP BY ALL
), linked AS (
    SELECT v.*, p.batch_id AS parent
    FROM stated v
    LEFT JOIN stated p
        ON p.entry = v.entry
        AND p.batch_id = if(NOT v.is_original AND v.named < v.batch_id, v.named, NULL)
), grown AS (
    SELECT entry, batch_id, batch_id AS root_batch_id, 0 AS depth, is_original AS is_complete
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT v.entry, v.batch_id, g.root_batch_id, g.depth + 1, g.is_complete
    FROM grown g JOIN linked v ON v.entry = g.entry AND v.parent = g.batch_id
)
SELECT unnest(entry), batch_id, root_batch_id, depth, is_complete FROM grown
