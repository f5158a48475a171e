SELECT *, (SELECT count(*) FROM typed_assignments a WHERE a.staff_id = s.staff_id) AS assignment_rows
FROM dim_staff s
