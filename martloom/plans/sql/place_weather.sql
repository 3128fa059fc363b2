-- with: newest_days
SELECT place_id, newest_days.* FROM places JOIN newest_days USING (latitude, longitude)
