-- uses: build_training_set
SELECT * FROM build_training_set
