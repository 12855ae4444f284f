-- Routes, without the store and email of a centre that has no organization.
SELECT pincode, vertical, dispatch_fc_id, organization_id,
    CASE WHEN organization_id IS NOT NULL THEN store_id END AS store_id,
    CASE WHEN organization_id IS NOT NULL THEN organization_email_id END AS organization_email_id
FROM pincode_routes
