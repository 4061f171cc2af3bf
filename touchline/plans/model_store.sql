-- The stored parameter rows of the model, unchanged.
SELECT * FROM model_params WHERE model_id = 'press-net-2027-02'
