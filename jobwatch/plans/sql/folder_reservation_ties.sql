-- Folders whose latest reservation date is shared by several rows.
WITH l AS (${LATEST_FOLDER_RESERVATION})
SELECT min(folder) AS folder, count(*) AS n_rows,
       list_sort(list(DISTINCT scrum_team) FILTER (WHERE scrum_team IS NOT NULL)) AS teams
FROM l GROUP BY lower(folder) HAVING count(*) >= 2
