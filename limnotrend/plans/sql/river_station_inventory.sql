SELECT DISTINCT site_id, station_id, station, north, east, water_body_id
FROM river_chemistry
SEMI JOIN (SELECT struct_pack(station, north, east) AS site FROM ${river_monthly_means})
       ON site = struct_pack(station, north, east)
