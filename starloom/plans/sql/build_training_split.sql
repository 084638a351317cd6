SELECT * FROM delivered_training
