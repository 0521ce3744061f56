-- uses: car_samples
SELECT * EXCLUDE (drs) FROM car_samples
