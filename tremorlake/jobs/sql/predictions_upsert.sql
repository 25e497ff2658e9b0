SELECT event_id, actual_mag, predicted_mag, abs(miss) AS prediction_error, depth_km, depth_band,
       nst, gap, rms, make_timestamp(epoch_us(predicted_at)) AS predicted_at
FROM newest_scores
