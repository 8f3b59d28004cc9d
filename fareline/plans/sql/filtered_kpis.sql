WITH chosen AS (
    FROM ({plans/trips_with_modes}) SEMI JOIN users USING (user_id)
    WHERE trip_date BETWEEN '2024-01-01' AND '2024-06-30'
      AND mode_name IN ('Metro', 'Tramway', 'Motorbus')
      AND user_id IN (SELECT user_id FROM trips GROUP BY user_id HAVING count(*) > 50)
      AND (contains(route_name, 'Line') OR contains(route_name, 'Service'))
      AND payment_method IN ('card', 'mobile')
)
{plans/headline_figures}
