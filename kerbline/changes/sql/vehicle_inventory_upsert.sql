SELECT
    * EXCLUDE (in_inventory, updated),
    CASE
        WHEN in_inventory THEN 'kept'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicles) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM vehicle_records
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY
        updated DESC, in_inventory DESC, active DESC, vehicle_license_number DESC,
        registration_name DESC, license_type DESC, expiration_date DESC,
        permit_license_number DESC, certification_date DESC, vehicle_year DESC,
        base_telephone_number DESC, base_address DESC, last_update_timestamp DESC,
        brand DESC, vehicle_type DESC
) = 1
