-- Reservations on each folder's latest valid date, ties kept.
WITH d AS (
  SELECT *, replace(replace(reservation_date, '//', '/'), '20222', '2022') AS fixed FROM folder_inventory
), p AS (
  SELECT *, CASE WHEN regexp_full_match(fixed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(fixed, '%d/%m/%Y')::DATE END AS dd FROM d
), m AS (SELECT lower(folder) AS lf, max(dd) AS md FROM p GROUP BY 1)
SELECT p.folder, p.reservation_date, p.scrum_team, p.responsible
FROM p JOIN m ON lower(p.folder) = m.lf AND p.dd = m.md
