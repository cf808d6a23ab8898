SELECT * FROM iot_source_2 EXCEPT SELECT * FROM iot_source_1
