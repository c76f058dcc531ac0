-- uses: selected_trips
SELECT selection, day_order::INT AS day_order,
       ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][day_order] AS day_label,
       trips[0] AS h00, trips[1] AS h01, trips[2] AS h02, trips[3] AS h03,
       trips[4] AS h04, trips[5] AS h05, trips[6] AS h06, trips[7] AS h07,
       trips[8] AS h08, trips[9] AS h09, trips[10] AS h10, trips[11] AS h11,
       trips[12] AS h12, trips[13] AS h13, trips[14] AS h14, trips[15] AS h15,
       trips[16] AS h16, trips[17] AS h17, trips[18] AS h18, trips[19] AS h19,
       trips[20] AS h20, trips[21] AS h21, trips[22] AS h22, trips[23] AS h23
FROM (SELECT selection, unnest(range(1, 8)) AS day_order
      FROM (SELECT DISTINCT selection FROM selected_trips))
LEFT JOIN (SELECT selection, isodow(trip_date) AS day_order,
                  histogram(pickup_hour)::MAP(INT, BIGINT) AS trips
           FROM selected_trips
           GROUP BY ALL) USING (selection, day_order)
