SELECT 'train' AS split, * FROM car_train
UNION ALL BY NAME
SELECT 'test' AS split, * FROM car_test
