-- uses: typed_application_updates
SELECT * FROM typed_application_updates
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY updated_at DESC, update_id DESC) = 1
