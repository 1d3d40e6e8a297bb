WITH history AS ($bronze_to_silver)
SELECT * FROM ($latest_versions)
