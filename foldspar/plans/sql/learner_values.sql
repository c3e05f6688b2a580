-- Each learner's mean prediction per run and car.
SELECT run, learner, car_id, avg(prediction) AS value
FROM reg_predictions WHERE prediction IS NOT NULL GROUP BY ALL
