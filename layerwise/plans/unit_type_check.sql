-- Ward unit types outside the accepted list, with their row counts.
SELECT loai AS value_field, COUNT(*) AS n_records
FROM ward_features
WHERE loai IS NOT NULL AND loai NOT IN ('Xã', 'Phường', 'Thị trấn')
GROUP BY loai
