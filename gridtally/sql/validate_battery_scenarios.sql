-- Scenarios that cannot be simulated, with the first failing test.
SELECT scenario_id, capacity, initial_charge,
       CASE WHEN capacity < 0 THEN 'negative capacity'
            WHEN initial_charge < 0 THEN 'negative charge'
            ELSE 'charge above capacity' END AS reason
FROM battery_scenarios
WHERE capacity < 0 OR initial_charge < 0 OR initial_charge > capacity
