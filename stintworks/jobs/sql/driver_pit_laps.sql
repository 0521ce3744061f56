-- uses: race_laps
SELECT year, race, driver, driver_number, lap_number, pit_in_time, pit_out_time,
       compound, tyre_life,
       stint
FROM race_laps
WHERE pit_in_time IS NOT NULL
