-- uses: geo
SELECT CASE WHEN a.ip_start < b.ip_start OR (a.ip_start = b.ip_start AND a.network < b.network)
            THEN a.network ELSE b.network END AS network_a,
       CASE WHEN a.ip_start < b.ip_start OR (a.ip_start = b.ip_start AND a.network < b.network)
            THEN b.network ELSE a.network END AS network_b,
       greatest(a.ip_start, b.ip_start) AS overlap_start, least(a.ip_end, b.ip_end) AS overlap_end
FROM ranges a JOIN ranges b ON a.network < b.network AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
